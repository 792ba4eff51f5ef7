"""Preparation of text corpora for language-model training, on Spark.

Every operator takes a DataFrame of documents (or vectors), reads only the
columns it names, and works on whole texts and all rows.  Jobs that a data
folder can feed directly take ``(spark, base)``.
"""
