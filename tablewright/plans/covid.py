"""Epidemic time series: daily case and death reports per location, joined
with vaccination reports, with running totals, percentages and roll-ups.

Reports can be revised: a location-day may arrive again later with changed
counts, and some rows repeat exactly.  Unless a job states otherwise it works
on *current* reports - per location (trailing spaces removed) and date, the
row with the latest ``reported_at``.  Counts exported as text are read with
:func:`tablewright.functions.parse_count`.  "Countries" are rows with a
continent; roll-ups such as World have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions import parse_count, percent_of
from tablewright.operators import latest_per_key, write_range_clustered
from tablewright.operators.versions import commit_version, read_current
from tablewright.session import fresh_dir, work_root
from tablewright.sources import read_table, table_path

# ---------------------------------------------------------------- helpers


def current_reports(reports: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest report per location (trailing spaces removed) and date.

    ``columns`` limits the rows to the columns a job needs before the
    selection, so the scan reads only those.  Rows of one location-day with
    equal ``reported_at`` are exact copies, so which of them is kept does not
    depend on the columns chosen.
    """
    if columns is not None:
        keep = ["location", "date", "reported_at"] + [c for c in columns if c not in ("location", "date", "reported_at")]
        reports = reports.select(*keep)
    return latest_per_key(reports.withColumn("location", F.rtrim("location")), ["location", "date"], "reported_at")


def countries(df: DataFrame) -> DataFrame:
    return df.where(F.col("continent").isNotNull())


def _deaths(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "covid_deaths")


def _vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "covid_vaccinations")


# DuckDB building blocks for the SQL statements below: current reports of
# each table, and the text-count rule.
_CURRENT_DEATHS = """
cur_deaths AS (
  SELECT * FROM (SELECT * EXCLUDE (location), rtrim(location) AS location FROM covid_deaths)
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
)"""
_CURRENT_VACCINATIONS = """
cur_vacc AS (
  SELECT * FROM (SELECT * EXCLUDE (location), rtrim(location) AS location FROM covid_vaccinations)
  QUALIFY row_number() OVER (PARTITION BY location, date ORDER BY reported_at DESC) = 1
)"""


def _count_sql(col: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({col}), '[0-9]+(\\.0)?') "
        f"THEN TRY_CAST(regexp_extract(trim({col}), '^([0-9]+)', 1) AS BIGINT) END"
    )


def _pct_sql(a: str, b: str) -> str:
    return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0) * 100"


# ---------------------------------------------------------------- first looks


def preview(deaths: DataFrame) -> DataFrame:
    """Country rows as stored (repeats and revisions kept), by location, date, reported_at."""
    return countries(deaths).orderBy("location", "date", "reported_at")


def covid_preview(spark: SparkSession, base: str) -> DataFrame:
    return preview(_deaths(spark, base))


PREVIEW_SQL = """
SELECT iso_code, continent, location, date, population, total_cases, new_cases,
       total_deaths, new_deaths, reported_at
FROM covid_deaths WHERE continent IS NOT NULL
"""


def key_columns(deaths: DataFrame) -> DataFrame:
    """The six key columns of every stored country row, by location and date."""
    return (
        countries(deaths)
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


def covid_key_columns(spark: SparkSession, base: str) -> DataFrame:
    return key_columns(_deaths(spark, base))


KEY_COLUMNS_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths WHERE continent IS NOT NULL
"""

# ---------------------------------------------------------------- rates


def death_percentage(deaths: DataFrame, pattern: str = "%states%") -> DataFrame:
    """Daily deaths per confirmed case, in percent, for countries whose name matches ``pattern`` (any case)."""
    cur = countries(current_reports(deaths, ["continent", "total_cases", "total_deaths"])).where(
        F.col("location").ilike(pattern)
    )
    td = parse_count("total_deaths")
    return cur.select(
        "location",
        "date",
        "total_cases",
        td.alias("total_deaths"),
        percent_of(td, "total_cases").alias("death_percentage"),
    ).orderBy("location", "date")


def covid_death_percentage(spark: SparkSession, base: str) -> DataFrame:
    return death_percentage(_deaths(spark, base))


DEATH_PERCENTAGE_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT location, date, total_cases, {_count_sql('total_deaths')} AS total_deaths,
       {_pct_sql(_count_sql('total_deaths'), 'total_cases')} AS death_percentage
FROM cur_deaths WHERE continent IS NOT NULL AND location ILIKE '%states%'
"""


def infection_percentage(deaths: DataFrame) -> DataFrame:
    """Daily cases per population, in percent, for every location including roll-ups."""
    return (
        current_reports(deaths, ["population", "total_cases"])
        .select(
            "location",
            "date",
            "population",
            "total_cases",
            percent_of("total_cases", "population").alias("percent_population_infected"),
        )
        .orderBy("location", "date")
    )


def covid_infection_percentage(spark: SparkSession, base: str) -> DataFrame:
    return infection_percentage(_deaths(spark, base))


INFECTION_PERCENTAGE_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT location, date, population, total_cases,
       {_pct_sql('total_cases', 'population')} AS percent_population_infected
FROM cur_deaths
"""


def peak_infection(deaths: DataFrame, above: float = 10) -> DataFrame:
    """Peak case count and infection rate per location and population, rate above ``above``."""
    return (
        current_reports(deaths, ["population", "total_cases"])
        .groupBy("location", "population")
        .agg(
            F.max("total_cases").alias("highest_infection_count"),
            F.max(percent_of("total_cases", "population")).alias("percent_population_infected"),
        )
        .where(F.col("percent_population_infected") > above)
        .orderBy(F.desc("percent_population_infected"), "location")
    )


def covid_peak_infection(spark: SparkSession, base: str) -> DataFrame:
    return peak_infection(_deaths(spark, base))


PEAK_INFECTION_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT location, population, max(total_cases) AS highest_infection_count,
       max({_pct_sql('total_cases', 'population')}) AS percent_population_infected
FROM cur_deaths GROUP BY location, population
HAVING max({_pct_sql('total_cases', 'population')}) > 10
"""


def peak_deaths(deaths: DataFrame, above: int = 1000) -> DataFrame:
    """Largest cumulative death count per country (numeric, not text order), above ``above``."""
    return (
        countries(current_reports(deaths, ["continent", "total_deaths"]))
        .groupBy("location")
        .agg(F.max(parse_count("total_deaths")).alias("total_death_count"))
        .where(F.col("total_death_count") > above)
        .orderBy(F.desc("total_death_count"), "location")
    )


def covid_peak_deaths(spark: SparkSession, base: str) -> DataFrame:
    return peak_deaths(_deaths(spark, base))


PEAK_DEATHS_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT location, max({_count_sql('total_deaths')}) AS total_death_count
FROM cur_deaths WHERE continent IS NOT NULL GROUP BY location
HAVING max({_count_sql('total_deaths')}) > 1000
"""


def continent_deaths(deaths: DataFrame, above: int = 50000) -> DataFrame:
    """Sum of the *cumulative* death column over all country days, per continent.

    This counts each death once for every later day, exactly as the original
    report did; :func:`continent_death_toll` counts each death once.
    """
    return (
        countries(current_reports(deaths, ["continent", "total_deaths"]))
        .groupBy("continent")
        .agg(F.sum(parse_count("total_deaths")).alias("total_death_count"))
        .where(F.col("total_death_count") > above)
        .orderBy(F.desc("total_death_count"))
    )


def covid_continent_deaths(spark: SparkSession, base: str) -> DataFrame:
    return continent_deaths(_deaths(spark, base))


CONTINENT_DEATHS_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT continent, CAST(sum({_count_sql('total_deaths')}) AS BIGINT) AS total_death_count
FROM cur_deaths WHERE continent IS NOT NULL GROUP BY continent
HAVING sum({_count_sql('total_deaths')}) > 50000
"""


def global_totals(deaths: DataFrame) -> DataFrame:
    """World sums of new cases and new deaths over countries, with deaths per case in percent."""
    return (
        countries(current_reports(deaths, ["continent", "new_cases", "new_deaths"]))
        .agg(
            F.sum("new_cases").alias("total_cases"),
            F.sum(parse_count("new_deaths")).alias("total_deaths"),
        )
        .withColumn("death_percentage", percent_of("total_deaths", "total_cases"))
    )


def covid_global_totals(spark: SparkSession, base: str) -> DataFrame:
    return global_totals(_deaths(spark, base))


GLOBAL_TOTALS_SQL = f"""
WITH {_CURRENT_DEATHS},
t AS (SELECT sum(new_cases) AS total_cases, CAST(sum({_count_sql('new_deaths')}) AS BIGINT) AS total_deaths
      FROM cur_deaths WHERE continent IS NOT NULL)
SELECT total_cases, total_deaths, {_pct_sql('total_deaths', 'total_cases')} AS death_percentage FROM t
"""


def deaths_per_population(deaths: DataFrame) -> DataFrame:
    """Peak cumulative deaths per country as a percentage of its population."""
    return (
        countries(current_reports(deaths, ["continent", "total_deaths", "population"]))
        .groupBy("location")
        .agg(F.max(percent_of(parse_count("total_deaths"), "population")).alias("death_rate"))
    )


def covid_deaths_per_population(spark: SparkSession, base: str) -> DataFrame:
    return deaths_per_population(_deaths(spark, base))


DEATHS_PER_POPULATION_SQL = f"""
WITH {_CURRENT_DEATHS}
SELECT location, max({_pct_sql(_count_sql('total_deaths'), 'population')}) AS death_rate
FROM cur_deaths WHERE continent IS NOT NULL GROUP BY location
"""


def continent_death_toll(deaths: DataFrame, above: int = 50000) -> DataFrame:
    """Deaths per continent counted once: the sum of each country's peak cumulative deaths."""
    peaks = (
        countries(current_reports(deaths, ["continent", "total_deaths"]))
        .groupBy("continent", "location")
        .agg(F.max(parse_count("total_deaths")).alias("peak"))
    )
    return (
        peaks.groupBy("continent")
        .agg(F.sum("peak").alias("total_death_count"))
        .where(F.col("total_death_count") > above)
        .orderBy(F.desc("total_death_count"))
    )


def covid_continent_death_toll(spark: SparkSession, base: str) -> DataFrame:
    return continent_death_toll(_deaths(spark, base))


CONTINENT_DEATH_TOLL_SQL = f"""
WITH {_CURRENT_DEATHS},
peaks AS (SELECT continent, location, max({_count_sql('total_deaths')}) AS peak
          FROM cur_deaths WHERE continent IS NOT NULL GROUP BY continent, location)
SELECT continent, CAST(sum(peak) AS BIGINT) AS total_death_count FROM peaks
GROUP BY continent HAVING sum(peak) > 50000
"""

# ---------------------------------------------------------------- vaccinations


def joined_vaccinations(deaths: DataFrame, vaccinations: DataFrame, countries_only: bool = True) -> DataFrame:
    """Current death and vaccination reports joined on location and date, with a running total.

    ``rolling_people_vaccinated`` is the sum of new vaccinations over the
    location's joined days up to and including this one (nulls skipped, null
    before the first value).  The join comes first, so a vaccination day with
    no death report never enters a total.
    """
    d = current_reports(deaths, ["continent", "population"])
    if countries_only:
        d = countries(d)
    v = current_reports(vaccinations, ["new_vaccinations"]).select(
        "location", "date", parse_count("new_vaccinations").alias("new_vaccinations")
    )
    # One row per location and date on both sides, so rows and range frames agree.
    # After the latest-report selection a location holds one row per day, so
    # each window partition is bounded by the length of the series, however
    # many revisions or repeats the raw reports of a location carry.
    running = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.select("continent", "location", "date", "population").join(v, ["location", "date"]).select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        F.sum("new_vaccinations").over(running).alias("rolling_people_vaccinated"),
    )


def rolling_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined country days with the running vaccination total, by location and date."""
    return joined_vaccinations(deaths, vaccinations).orderBy("location", "date")


def covid_rolling_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return rolling_vaccinations(_deaths(spark, base), _vaccinations(spark, base))


def _joined_sql(filter_countries: bool) -> str:
    where = "WHERE d.continent IS NOT NULL" if filter_countries else ""
    return f"""
WITH {_CURRENT_DEATHS}, {_CURRENT_VACCINATIONS},
j AS (
  SELECT d.continent, d.location, d.date, d.population, {_count_sql('v.new_vaccinations')} AS new_vaccinations
  FROM cur_deaths d JOIN cur_vacc v ON d.location = v.location AND d.date = v.date {where}
),
r AS (
  SELECT *, CAST(sum(new_vaccinations) OVER (PARTITION BY location ORDER BY date) AS BIGINT)
         AS rolling_people_vaccinated FROM j
)"""


ROLLING_VACCINATIONS_SQL = (
    _joined_sql(True)
    + """
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated FROM r
"""
)


def percent_vaccinated(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Running vaccinations as a percentage of population (not capped at 100)."""
    return joined_vaccinations(deaths, vaccinations).withColumn(
        "percent_population_vaccinated", percent_of("rolling_people_vaccinated", "population")
    )


def covid_percent_vaccinated(spark: SparkSession, base: str) -> DataFrame:
    return percent_vaccinated(_deaths(spark, base), _vaccinations(spark, base))


PERCENT_VACCINATED_SQL = (
    _joined_sql(True)
    + f"""
SELECT continent, location, date, population, new_vaccinations, rolling_people_vaccinated,
       {_pct_sql('rolling_people_vaccinated', 'population')} AS percent_population_vaccinated FROM r
"""
)

STAGE_SCHEMA = (
    "continent string, location string, date timestamp_ntz, population decimal(18,0), "
    "new_vaccinations decimal(18,0), rolling_people_vaccinated decimal(18,0)"
)


def stage_vaccinations(deaths: DataFrame, vaccinations: DataFrame, root: str) -> DataFrame:
    """Build the typed vaccination staging table for all locations and read it back.

    The joined series (no continent filter) is cast to the staging schema
    and committed as the new current version of the table at ``root``; the
    previous version is replaced for readers but not deleted.  The result is
    read from the staged files, so it stays fixed when the sources change,
    and gains the vaccination percentage.
    """
    spark = deaths.sparkSession
    staged = joined_vaccinations(deaths, vaccinations, countries_only=False).select(
        "continent",
        "location",
        "date",
        F.col("population").cast("decimal(18,0)").alias("population"),
        F.col("new_vaccinations").cast("decimal(18,0)").alias("new_vaccinations"),
        F.col("rolling_people_vaccinated").cast("decimal(18,0)").alias("rolling_people_vaccinated"),
    )
    commit_version(staged, root)
    back = read_current(spark, root, STAGE_SCHEMA)
    return back.withColumn(
        "percent_population_vaccinated", percent_of("rolling_people_vaccinated", "population")
    )


def covid_stage_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    root = f"{work_root(spark)}/covid_vaccination_stage"
    return stage_vaccinations(_deaths(spark, base), _vaccinations(spark, base), root)


STAGE_VACCINATIONS_SQL = (
    _joined_sql(False)
    + """,
s AS (SELECT continent, location, date, CAST(population AS DECIMAL(18,0)) AS population,
             CAST(new_vaccinations AS DECIMAL(18,0)) AS new_vaccinations,
             CAST(rolling_people_vaccinated AS DECIMAL(18,0)) AS rolling_people_vaccinated FROM r)
SELECT *, CAST(rolling_people_vaccinated AS DOUBLE) / NULLIF(CAST(population AS DOUBLE), 0) * 100
       AS percent_population_vaccinated FROM s
"""
)


def continent_vaccination_rate(staged: DataFrame) -> DataFrame:
    """Unweighted mean vaccination percentage per continent over staged location-days.

    Roll-up rows (no continent) form their own group.
    """
    return (
        staged.groupBy("continent")
        .agg(F.avg("percent_population_vaccinated").alias("avg_vaccination_rate"))
        .orderBy(F.desc_nulls_last("avg_vaccination_rate"))
    )


def covid_continent_vaccination_rate(spark: SparkSession, base: str) -> DataFrame:
    return continent_vaccination_rate(covid_stage_vaccinations(spark, base))


CONTINENT_VACCINATION_RATE_SQL = (
    _joined_sql(False)
    + f"""
SELECT continent, avg({_pct_sql('CAST(rolling_people_vaccinated AS DECIMAL(18,0))', 'CAST(population AS DECIMAL(18,0))')})
       AS avg_vaccination_rate
FROM r GROUP BY continent
"""
)


# The joined country series as Spark SQL over two source relations.  A view
# defined by SQL text is re-resolved on every read, so it lists the source
# files again each time; a view made from a DataFrame would keep the file list
# of the moment it was made.
_VIEW_TEMPLATE = """
CREATE OR REPLACE TEMPORARY VIEW {name} AS
WITH d AS (
  SELECT continent, location, date, population FROM (
    SELECT continent, rtrim(location) AS location, date, population,
           row_number() OVER (PARTITION BY rtrim(location), date
                              ORDER BY reported_at DESC, continent, population) AS rn
    FROM {deaths}) WHERE rn = 1 AND continent IS NOT NULL
),
v AS (
  SELECT location, date,
         CASE WHEN trim(new_vaccinations) RLIKE '^[0-9]+([.]0)?$'
              THEN try_cast(regexp_extract(trim(new_vaccinations), '^([0-9]+)', 1) AS BIGINT) END
           AS new_vaccinations
  FROM (
    SELECT rtrim(location) AS location, date, new_vaccinations,
           row_number() OVER (PARTITION BY rtrim(location), date
                              ORDER BY reported_at DESC, new_vaccinations) AS rn
    FROM {vaccinations}) WHERE rn = 1
)
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       sum(v.new_vaccinations) OVER (PARTITION BY d.location ORDER BY d.date
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS rolling_people_vaccinated
FROM d JOIN v ON d.location = v.location AND d.date = v.date
"""


def parquet_relation(path: str) -> str:
    """A SQL relation that reads the parquet files at ``path`` afresh on every query."""
    return "parquet.`" + path.replace("`", "``") + "`"


def publish_vaccination_view(spark: SparkSession, deaths: str, vaccinations: str, name: str) -> DataFrame:
    """Publish the joined country series as the temporary view ``name``, replacing an earlier one.

    ``deaths`` and ``vaccinations`` are SQL relations (table names, or
    :func:`parquet_relation` of a folder).  The view holds the query, not the
    rows, so every read reflects the current source tables.  Returns the rows
    read through the view.
    """
    spark.sql(_VIEW_TEMPLATE.format(name=name, deaths=deaths, vaccinations=vaccinations))
    return spark.table(name)


def covid_vaccination_view(spark: SparkSession, base: str) -> DataFrame:
    return publish_vaccination_view(
        spark,
        parquet_relation(table_path(base, "covid_deaths")),
        parquet_relation(table_path(base, "covid_vaccinations")),
        "percent_population_vaccinated",
    )


VACCINATION_VIEW_SQL = ROLLING_VACCINATIONS_SQL


def union_sources(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Country rows of both tables as stored, stacked and tagged with their source."""
    a = countries(deaths).select(
        "location", "date", "total_cases", "total_deaths", "population", F.lit("COVID").alias("source")
    )
    b = countries(vaccinations).select(
        "location",
        "date",
        F.lit(None).cast("double").alias("total_cases"),
        F.lit(None).cast("string").alias("total_deaths"),
        "population",
        F.lit("VACCINATION").alias("source"),
    )
    return a.unionByName(b)


def covid_union_sources(spark: SparkSession, base: str) -> DataFrame:
    return union_sources(_deaths(spark, base), _vaccinations(spark, base))


UNION_SOURCES_SQL = """
SELECT location, date, total_cases, total_deaths, population, 'COVID' AS source
FROM covid_deaths WHERE continent IS NOT NULL
UNION ALL
SELECT location, date, CAST(NULL AS DOUBLE), CAST(NULL AS VARCHAR), population, 'VACCINATION'
FROM covid_vaccinations WHERE continent IS NOT NULL
"""


def above_average_vaccinations(vaccinations: DataFrame) -> DataFrame:
    """Location-days whose new vaccinations exceed the mean over all current reports."""
    cur = current_reports(vaccinations, ["population", "new_vaccinations"]).withColumn(
        "__nv", parse_count("new_vaccinations")
    )
    mean = cur.agg(F.avg("__nv")).scalar()
    return cur.where(F.col("__nv") > mean).select("location", "population").orderBy("location")


def covid_above_average_vaccinations(spark: SparkSession, base: str) -> DataFrame:
    return above_average_vaccinations(_vaccinations(spark, base))


ABOVE_AVERAGE_VACCINATIONS_SQL = f"""
WITH {_CURRENT_VACCINATIONS},
c AS (SELECT location, population, {_count_sql('new_vaccinations')} AS nv FROM cur_vacc)
SELECT location, population FROM c WHERE nv > (SELECT avg(nv) FROM c)
"""

# ---------------------------------------------------------------- reports over time


def country_months(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Cases, deaths, fatality and vaccinated share per country and month.

    Both tables are cut to one row per location and month before they meet.
    The vaccinated people of a month are the most ever reported up to its end,
    also where the months between have no death report.
    """
    month = F.trunc("date", "month").alias("month")
    died = (
        countries(current_reports(deaths, ["continent", "population", "new_cases", "new_deaths"]))
        .groupBy("location", month)
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum(parse_count("new_deaths")).alias("new_deaths"),
            F.max_by("population", "date").alias("population"),
        )
    )
    vaccinated = (
        current_reports(vaccinations, ["people_vaccinated"])
        .groupBy("location", month).agg(F.max(parse_count("people_vaccinated")).alias("vaccinated"))
    )
    so_far = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (
        died.withColumn("reported", F.lit(True))
        .join(vaccinated, ["location", "month"], "full")
        .withColumn("people_vaccinated", F.max("vaccinated").over(so_far))
        .where("reported")
        .select(
            "location", "month", "new_cases", "new_deaths",
            percent_of("new_deaths", "new_cases").alias("fatality_percent"),
            "people_vaccinated", "population",
            percent_of("people_vaccinated", "population").alias("vaccinated_percent"),
        )
    )


def covid_country_months(spark: SparkSession, base: str) -> DataFrame:
    return country_months(_deaths(spark, base), _vaccinations(spark, base))


COUNTRY_MONTHS_SQL = f"""
WITH {_CURRENT_DEATHS}, {_CURRENT_VACCINATIONS},
d AS (SELECT location, CAST(date_trunc('month', date) AS DATE) AS month, sum(new_cases) AS new_cases,
             CAST(sum({_count_sql("new_deaths")}) AS BIGINT) AS new_deaths, arg_max(population, date) AS population
      FROM cur_deaths WHERE continent IS NOT NULL GROUP BY 1, 2),
v AS (SELECT location, date, {_count_sql("people_vaccinated")} AS people FROM cur_vacc),
m AS (SELECT d.location, d.month, max(v.people) AS people_vaccinated
      FROM d LEFT JOIN v ON v.location = d.location AND v.date < d.month + INTERVAL 1 MONTH GROUP BY 1, 2)
SELECT location, month, new_cases, new_deaths, {_pct_sql("new_deaths", "new_cases")} AS fatality_percent,
       people_vaccinated, population, {_pct_sql("people_vaccinated", "population")} AS vaccinated_percent
FROM d JOIN m USING (location, month)
"""


def seven_day_cases(deaths: DataFrame) -> DataFrame:
    """Mean new cases over the seven calendar days up to each report, and its ratio to a week before.

    The windows span days, not rows, so days without a report are neither
    filled nor counted.
    """
    day = F.datediff("date", F.lit("1970-01-01").cast("date"))
    by_day = Window.partitionBy("location").orderBy("day")
    return (
        countries(current_reports(deaths, ["continent", "new_cases"]))
        .withColumn("day", day)
        .withColumn("seven_day_mean", F.avg("new_cases").over(by_day.rangeBetween(-6, 0)))
        .withColumn("week_before", F.max("seven_day_mean").over(by_day.rangeBetween(-7, -7)))
        .select("location", "date", "new_cases", "seven_day_mean",
                F.try_divide("seven_day_mean", "week_before").alias("week_ratio"))
    )


def covid_seven_day_cases(spark: SparkSession, base: str) -> DataFrame:
    return seven_day_cases(_deaths(spark, base))


SEVEN_DAY_CASES_SQL = f"""
WITH {_CURRENT_DEATHS},
c AS (SELECT * FROM cur_deaths WHERE continent IS NOT NULL),
m AS (SELECT a.location, a.date, any_value(a.new_cases) AS new_cases, avg(b.new_cases) AS seven_day_mean
      FROM c a JOIN c b ON a.location = b.location AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date GROUP BY 1, 2)
SELECT m.location, m.date, m.new_cases, m.seven_day_mean,
       m.seven_day_mean / NULLIF(w.seven_day_mean, 0) AS week_ratio
FROM m LEFT JOIN m w ON w.location = m.location AND w.date = m.date - INTERVAL 7 DAY
"""


def waves(deaths: DataFrame) -> DataFrame:
    """Start, peak, end and toll of every wave of cases in each country.

    A wave is a longest run of reports whose seven-day mean of new cases is above the country's overall mean.
    """
    reports = countries(current_reports(deaths, ["continent", "new_cases", "new_deaths"]))
    by_day = Window.partitionBy("location").orderBy("day")
    high = reports.select(
        "location", "date", "new_cases", parse_count("new_deaths").alias("new_deaths"), F.unix_date(F.to_date("date")).alias("day"),
    ).select("*", F.avg("new_cases").over(by_day.rangeBetween(-6, 0)).alias("mean"),
             F.avg("new_cases").over(Window.partitionBy("location")).alias("overall"))
    high = high.withColumn("high", F.coalesce(F.col("mean") > F.col("overall"), F.lit(False)))
    # Reports of one run have the same number of low reports before them.
    run = F.count_if(~F.col("high")).over(by_day.rowsBetween(Window.unboundedPreceding, 0))
    date = F.to_date("date")
    return (
        high.withColumn("run", run).where("high").groupBy("location", "run")
        .agg(
            F.min(date).alias("started_on"), F.max(date).alias("ended_on"),
            F.min_by(date, F.struct(-F.col("mean"), "date")).alias("peak_on"), F.max("mean").alias("peak_mean"),
            F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths"),
        )
        .drop("run")
    )


def covid_waves(spark: SparkSession, base: str) -> DataFrame:
    return waves(_deaths(spark, base))


WAVES_SQL = f"""
WITH {_CURRENT_DEATHS},
c AS (SELECT location, date, new_cases, {_count_sql('new_deaths')} AS new_deaths FROM cur_deaths WHERE continent IS NOT NULL),
m AS (SELECT a.location, a.date, any_value(a.new_cases) AS new_cases, any_value(a.new_deaths) AS new_deaths, avg(b.new_cases) AS mean
      FROM c a JOIN c b ON a.location = b.location AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date GROUP BY 1, 2),
h AS (SELECT m.*, coalesce(mean > o.overall, false) AS high
      FROM m JOIN (SELECT location, avg(new_cases) AS overall FROM c GROUP BY 1) o ON m.location = o.location),
r AS (SELECT *, row_number() OVER (PARTITION BY location ORDER BY date)
              - row_number() OVER (PARTITION BY location, high ORDER BY date) AS run FROM h)
SELECT location, CAST(min(date) AS DATE) AS started_on, CAST(max(date) AS DATE) AS ended_on,
       CAST(arg_min(date, struct_pack(a := -mean, b := date)) AS DATE) AS peak_on, max(mean) AS peak_mean,
       sum(new_cases) AS cases, CAST(sum(new_deaths) AS BIGINT) AS deaths
FROM r WHERE high GROUP BY location, run
"""


# ---------------------------------------------------------------- layout


def cluster_reports(deaths: DataFrame, target: str, files: int | None = None) -> DataFrame:
    """Rewrite the reports range-clustered by location then date, and read the copy back.

    Files cover contiguous location ranges and are sorted inside, so a
    lookup of one location (or a date range within it) skips the others by
    their min/max statistics.
    """
    write_range_clustered(deaths, target, ["location", "date"], files=files)
    return deaths.sparkSession.read.schema(deaths.schema).parquet(target)


def covid_layout(spark: SparkSession, base: str) -> DataFrame:
    return cluster_reports(_deaths(spark, base), fresh_dir(spark, "covid_layout") + "/data")


LAYOUT_SQL = "SELECT * FROM covid_deaths"
