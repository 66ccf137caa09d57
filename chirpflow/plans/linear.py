"""A linear softmax baseline on token counts, trained with Spark MLlib.

Features are the counts of the train vocabulary's tokens in each message; tokens outside
the vocabulary count toward ``<UNK>``. The model is MLlib's multinomial logistic
regression (one linear layer to three logits under mean softmax cross-entropy), which
trains with distributed L-BFGS over the feature vectors.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chirpflow.operators import metrics
from chirpflow.operators.vocab import encode_tokens
from chirpflow.plans.common import write_table
from chirpflow.plans.prepare import labeled_rows, prepare_messages
from chirpflow.session import new_work_dir
from chirpflow.sources.tables import messages

def count_features(rows: DataFrame, vocab: DataFrame) -> DataFrame:
    """Rows with the entries of a sparse vector of token counts: ``features`` is the struct in
    which Spark stores such a vector, as wide as the vocabulary."""
    size = vocab.count()
    distinct = F.array_sort(F.array_distinct("ids"))
    counts = F.transform("_distinct", lambda d: F.size(F.filter("ids", lambda i: i == d)).cast("double"))
    return (encode_tokens(rows, vocab, keep=("label_id", "split")).withColumn("_distinct", distinct)
            .withColumn("features", F.struct(
                F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
                F.col("_distinct").cast("array<int>").alias("indices"), counts.alias("values")))
            .drop("_distinct"))


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Stored count features, with ``features`` as a vector column."""
    schema = T.StructType([T.StructField("tweet_id", T.LongType()), T.StructField("split", T.StringType()),
                           T.StructField("label_id", T.IntegerType()), T.StructField("features", VectorUDT())])
    return spark.read.schema(schema).parquet(path)


def train_linear_classifier(spark: SparkSession, folder: str, reg: float = 1e-5,
                            max_iter: int = 100) -> DataFrame:
    """Fit the baseline on the train split, write the model and test predictions, and
    return the test report."""
    work = new_work_dir(spark, "train_linear_classifier")
    prep = prepare_messages(labeled_rows(messages(spark, folder, ["tweet", "label"])), work)
    write_table(count_features(prep.rows, prep.vocab)
                .select("tweet_id", "split", F.col("label_id").cast("int").alias("label_id"), "features"),
                f"{work}/features")
    feats = read_features(spark, f"{work}/features")
    lr = LogisticRegression(family="multinomial", regParam=reg, elasticNetParam=0.0, maxIter=max_iter,
                            standardization=False, featuresCol="features", labelCol="label_id")
    model = lr.fit(feats.where(F.col("split") == "train").withColumn("label_id", F.col("label_id").cast("double")))
    model.write().save(f"{work}/model")
    scored = model.transform(feats.where(F.col("split") == "test"))
    preds = write_table(scored.select(
        "tweet_id", "label_id", vector_to_array("rawPrediction", "float32").alias("logits"),
        F.col("prediction").cast("int").alias("prediction")), f"{work}/predictions")
    return write_table(metrics.classification_report(preds), f"{work}/report")
