"""Operators that turn a table of documents into training data for language models.

Each module holds one operator that takes and returns DataFrames; ``jobs``
applies them to the ``documents`` table of a data folder.

* ``language_model``  -- perplexity under a model of trusted text
* ``near_duplicates`` -- classes of near-identical texts
* ``personal_data``   -- spans that identify a person
* ``toxicity``        -- weighted word list with a calibrated score
* ``divergence``      -- documents whose make-up differs from their language
* ``mixing``          -- sampling to target shares of source, language, topic
* ``sharding``        -- reproducible shuffle into equal shards
* ``byte_pairs``      -- token ids by byte-pair ranks, and back to bytes
* ``sequence_files``  -- fixed-length token sequences in Arrow files
* ``search``          -- exact BM25 top-k with block-max pruning
* ``ranked_search``   -- best documents for the items of a query table
* ``repeats``         -- phrases that a text says over and over
* ``word_pieces``     -- token ids for vocabularies that mark word ends

``documents`` has the columns doc_id, text, lang, source and n_chars. More
columns may follow; operators name the ones they read and leave the rest.
"""
