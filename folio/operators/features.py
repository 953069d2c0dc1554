"""Hashed term frequency and TF-IDF.

The term-frequency vectors come from MLlib's ``HashingTF`` (signed MurmurHash3 x86-32 of
the UTF-8 bytes, seed 42, non-negative modulo ``num_features``), applied per book with no
shuffle. The IDF model is MLlib's ``IDF`` with ``idf = ln((N + 1) / (df + 1))``, ``df``
counted per bucket and ``N`` counting every book, also those without terms. Its fit is one
tree aggregation of ``num_features`` counters; the fitted weights can be saved and applied
to other books later without refitting.

Sparse vectors are turned into rows ``(file_name, bucket, ...)`` with ``unwrap_udt``, so the
tabular results never leave the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, IDFModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 1000


def hashed_tf(docs: DataFrame, input_col: str = "filtered", output_col: str = "tf",
              num_features: int = NUM_FEATURES) -> DataFrame:
    """Add a sparse vector of raw term counts per hash bucket."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features).transform(docs)


def term_buckets(terms: DataFrame, term_col: str = "term", num_features: int = NUM_FEATURES) -> DataFrame:
    """``term, bucket``: the hash bucket of every term, computed by the same hashing as ``hashed_tf``."""
    one = terms.select(term_col, F.array(F.col(term_col)).alias("_t"))
    v = hashed_tf(one, "_t", "_v", num_features)
    return v.select(term_col, F.unwrap_udt("_v")["indices"][0].alias("bucket"))


def fit_idf(tf: DataFrame, input_col: str = "tf", output_col: str = "tfidf") -> IDFModel:
    """Fit IDF weights on a term-frequency vector column (one eager aggregation)."""
    return IDF(inputCol=input_col, outputCol=output_col).fit(tf)


def save_idf(model: IDFModel, path: str) -> str:
    """Save fitted IDF weights (MLlib's model format) in a new folder, so that later jobs can apply them."""
    model.save(path)
    return path


def load_idf(path: str) -> IDFModel:
    """Load IDF weights saved by ``save_idf``."""
    return IDFModel.load(path)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """``bucket, doc_freq, idf`` for every bucket of a fitted model.

    The table has exactly ``num_features`` rows, a size fixed by the model, not the data.
    """
    idf = model.idf.toArray().tolist()
    df = list(model.docFreq)
    rows = [(i, int(df[i]), float(idf[i])) for i in range(len(idf))]
    return spark.createDataFrame(rows, "bucket int, doc_freq bigint, idf double")


def tf_rows(tf: DataFrame, tf_col: str = "tf", key: str = "file_name") -> DataFrame:
    """``file_name, bucket, tf`` for every non-zero bucket of every book."""
    u = F.unwrap_udt(F.col(tf_col))
    pairs = F.arrays_zip(u["indices"].alias("bucket"), u["values"].alias("tf"))
    return (tf.select(key, F.explode_outer(pairs).alias("e")).where(F.col("e").isNotNull())
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.tf").alias("tf")))


def tfidf_rows(vectors: DataFrame, key: str = "file_name", tf_col: str = "tf",
               tfidf_col: str = "tfidf") -> DataFrame:
    """``file_name, bucket, tf, weight`` for every non-zero term-frequency bucket.

    Weights of buckets present in every book are 0 and are kept.
    """
    t = F.unwrap_udt(F.col(tf_col))
    w = F.unwrap_udt(F.col(tfidf_col))
    zipped = F.arrays_zip(t["indices"].alias("bucket"), t["values"].alias("tf"),
                          w["values"].alias("weight"))
    return (vectors.select(key, F.explode_outer(zipped).alias("e")).where(F.col("e").isNotNull())
            .select(key, F.col("e.bucket").alias("bucket"), F.col("e.tf").alias("tf"),
                    F.col("e.weight").alias("weight")))


def dense_arrays(vectors: DataFrame, key: str = "file_name", tfidf_col: str = "tfidf") -> DataFrame:
    """``file_name, values``: the TF-IDF vector as a dense array of doubles."""
    return vectors.select(key, vector_to_array(F.col(tfidf_col)).alias("values"))


def sparse_parts(vectors: DataFrame, key: str = "file_name", tfidf_col: str = "tfidf") -> DataFrame:
    """``file_name, indices, values, norm`` of every TF-IDF vector; the norm is computed once per book."""
    u = F.unwrap_udt(F.col(tfidf_col))
    norm = F.sqrt(F.aggregate(u["values"], F.lit(0.0), lambda acc, x: acc + x * x))
    return vectors.select(key, u["indices"].alias("indices"), u["values"].alias("values"),
                          norm.alias("norm"))


def norms(vectors: DataFrame, key: str = "file_name", tfidf_col: str = "tfidf") -> DataFrame:
    """``file_name, norm``: the Euclidean length of every TF-IDF vector."""
    return sparse_parts(vectors, key, tfidf_col).select(key, "norm")
