"""Preparing text corpora for language-model training, on Spark.

Each module is one operator: a DataFrame in, a DataFrame out.  ``queries``
applies the operators to a folder of tables.

  mixing      Repeat and thin sources to reach target weights.
  pieces      SentencePiece encoding and decoding.
  simhash     Near-duplicate documents by SimHash fingerprint.
  quality     Quality classifier learned from heuristic labellers.
  lines       Remove lines that many documents share.
  licenses    Find licence notices and name their family.
  embeddings  Near-duplicate vectors by cosine.
  language    Language identification.
  exact       Exact duplicates by content sort.
  urls        Allow and block pages by URL, through redirects and canonical links.
  alignment   Match the tokens of two tokenizers in the same texts.
  packing     Pack token ids into sequences of a fixed length.
  tokens      Token ids by the tokenizers library.
  codes       Compress vectors to codes of a few bytes.
  components  Connected components of a link table, used by several of them.
"""
