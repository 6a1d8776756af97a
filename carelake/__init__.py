"""carelake: patient analytics on Apache Spark.

Loads clinical XML documents and medical and pharmacy claim extracts into
bronze tables, flattens the documents into silver problem and medication
tables, and merges all four sources into one gold profile row per patient.
Every transformation is a lazy DataFrame -> DataFrame function; reading and
writing tables happen only at the edges (``carelake.sources`` and
``carelake.plans``).
"""

__version__ = "0.1.0"
