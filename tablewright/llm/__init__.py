"""Operators and jobs that prepare text, pages and vectors for training language models.

* ``mixing``      - draw documents so that sources reach target shares of the words,
* ``exact_search``  - exact top-k inner products through a pivot-distance index,
* ``simhash``     - near-duplicate groups by SimHash fingerprints,
* ``packing``     - tokenize documents and pack them into full sequences,
* ``approx_search`` - nearest neighbours by cosine through random projections,
* ``boilerplate`` - remove lines that repeat across the pages of a site,
* ``url_rules``   - allow and block rules for hosts and paths,
* ``language``    - language identification by n-gram rank profiles,
* ``warc``        - write and read compressed web archives,
* ``secrets``     - find credentials and tell live-looking ones from copied examples,
* ``passages``    - remove passages that an earlier document already has,
* ``manifest``    - certify rows in a tree of digests and prove that they belong to it,
* ``ranked_search`` - the best documents for a query by weighted terms, through Bloom signatures,
* ``jobs``        - one job per operator over the stored tables.

The top-level module ``corpus_pipeline`` chains five of them.
"""
