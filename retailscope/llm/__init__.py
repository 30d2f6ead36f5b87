"""Preparation of language-model training data on Spark.

Each module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a source folder:

* ``packing``       -- conflict-constrained best-fit packing of texts into sequences.
* ``warc``          -- WARC archives: writer and splittable reader.
* ``quality``       -- quality rules compiled into one Spark projection.
* ``language``      -- language identification by nearest TF-IDF centroid.
* ``mixing``        -- replication of documents towards target source weights.
* ``toxicity``      -- toxicity scores from averaged subword embeddings.
* ``tokens``        -- token counts attributed to sections by character offsets.
* ``lines``         -- removal of repeated three-line windows.
* ``neardup``       -- near-duplicate join on word n-grams with MinHash bands.
* ``search``        -- exhaustive exact top-k search over vectors.
* ``sharding``      -- shards that each match the mixture of sources.
* ``conversations`` -- cheapest repair of the turns of conversations.
* ``whitening``     -- whitened principal components, repeated vectors counted apart.
"""
