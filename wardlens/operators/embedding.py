"""Encode texts as dense vectors.

An encoder maps a DataFrame of ``text_id`` and ``text`` to one of ``text_id``, a unit-length
``embedding`` and any additional columns. It may omit texts that it cannot encode.
"""

from collections.abc import Callable

import numpy as np
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    size,
    split,
    trim,
    unhex,
)
from pyspark.sql.types import ArrayType, FloatType

from wardlens.functions.names import named
from wardlens.functions.vectors import unit_vector, vector_sum
from wardlens.operators.joins import skew_join
from wardlens.runtime.session import get_shuffle_partitions

Encoder = Callable[[DataFrame], DataFrame]
ModelLoader = Callable[[], Callable[[np.ndarray], np.ndarray]]


def embed_text(df: DataFrame, text_col: str, encoder: Encoder) -> DataFrame:
    """Add the encoder's output columns to ``df``, encoding each distinct text once."""
    keyed = df.withColumn("text_id", unhex(sha2(named(text_col), 256)))
    texts = (
        keyed.select("text_id", named(text_col).alias("text"))
        .dropna(subset="text")
        .dropDuplicates(["text_id"])
    )
    return skew_join(keyed, encoder(texts), "text_id", may_broadcast=False).drop(
        "text_id"
    )


def word_vector_encoder(word_vectors: DataFrame) -> Encoder:
    """Return an encoder that sums word vectors (``word``, ``embedding``) and counts matches as ``n_known``.

    Text is tokenized into runs of ASCII letters and digits, which are lowercased for the lookup.
    """

    def encode(texts: DataFrame) -> DataFrame:
        (width,) = word_vectors.select(size("embedding")).first() or (1,)
        words = texts.select(
            "text_id", explode(regexp_extract_all("text", lit("[A-Za-z0-9]+"), 0))
        )
        words = words.select("text_id", lower("col").alias("word"))
        return (
            skew_join(words, word_vectors.select("word", "embedding"), "word", "inner")
            .groupBy("text_id")
            .agg(
                count("*").cast("int").alias("n_known"),
                vector_sum("embedding", width).alias("embedding"),
            )
            .withColumn("embedding", unit_vector(col("embedding")))
        )

    return encode


def trigram_encoder(width: int = 256) -> Encoder:
    """Return an encoder that counts character trigrams in ``width`` hash buckets.

    It needs no model weights, but captures spelling rather than meaning: "HR" is far from "Heart Rate".
    """

    def encode(texts: DataFrame) -> DataFrame:
        characters = split(concat(lit(" "), lower(trim("text")), lit(" ")), "")
        trigrams = NGram(n=3, inputCol="characters", outputCol="trigrams")
        hashing_tf = HashingTF(
            numFeatures=width, inputCol="trigrams", outputCol="counts"
        )
        trigram_counts = hashing_tf.transform(
            trigrams.transform(texts.withColumn("characters", characters))
        )
        return trigram_counts.select(
            "text_id", unit_vector(vector_to_array("counts")).alias("embedding")
        )

    return encode


def model_encoder(load_model: ModelLoader, batch_size: int = 128) -> Encoder:
    """Return an encoder that runs a pretrained model on all cores.

    ``load_model`` is called once per Python worker. It must return a function that maps an array of texts
    to a matrix with one row per text.
    """

    def encode(texts: DataFrame) -> DataFrame:
        predict = predict_batch_udf(
            load_model, return_type=ArrayType(FloatType()), batch_size=batch_size
        )
        repartitioned = texts.repartition(
            get_shuffle_partitions(texts.sparkSession), "text_id"
        )
        predictions = repartitioned.select(
            "text_id", predict("text").alias("embedding")
        )
        return predictions.withColumn("embedding", unit_vector(col("embedding")))

    return encode
