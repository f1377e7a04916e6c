"""Decision-tree classification with Spark ML, and scoring with stored trees.

Fitting uses Spark ML's distributed tree learner (binned split statistics
aggregated on executors, one pass per tree level). Category codes enter the
feature vector as ordered numbers, without encoding.

Stored trees (one row per node) become one row of arrays per tree, and every
exam walks them with a built-in array function: no Python per exam, and an
expression whose size does not depend on the trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F



def usable_filter(features: Sequence[str], label: str | None) -> Column:
    cols = list(features) + ([label] if label else [])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def usable_rows(df: DataFrame, features: Sequence[str], label: str | None) -> DataFrame:
    """Rows whose features (and label) are all present."""
    return df.filter(usable_filter(features, label))


def left_out_counts(usable: Column) -> list[Column]:
    """Aggregates: rows in, rows usable, rows left out for a null feature or label."""
    return [F.count(F.lit(1)).alias("n_rows"), F.count_if(usable).alias("n_usable"),
            F.count_if(~usable).alias("n_left_out")]


def assembler(features: Sequence[str], output: str = "features") -> VectorAssembler:
    """Packs the feature columns, in order, into one vector; a null feature fails the job."""
    return VectorAssembler(inputCols=list(features), outputCol=output, handleInvalid="error")


def features_array(features: Sequence[str]) -> Column:
    """The feature values as ``ARRAY<DOUBLE>`` in the given order (what the vector holds)."""
    return F.array(*[F.col(c).cast("double") for c in features])


def fit_tree(train: DataFrame, features: Sequence[str], label: str, seed: int = 42,
             **params) -> DecisionTreeClassificationModel:
    """Fit a binary decision tree on ``train`` (usable rows only) with Spark ML."""
    data = assembler(features).transform(train.select(*features, F.col(label).cast("double").alias("label")))
    tree = DecisionTreeClassifier(labelCol="label", featuresCol="features", seed=seed, **params)
    return tree.fit(data)


def score(model: DecisionTreeClassificationModel, df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``prediction`` and ``prob_pos`` (the leaf's share of class 1 among its training rows).

    A tree trained on class 0 alone knows no class 1, so ``prob_pos`` is 0.
    """
    scorer = model.copy()
    scorer.setFeaturesCol("_features").setPredictionCol("_prediction") \
          .setProbabilityCol("_probability").setRawPredictionCol("_raw")
    scored = scorer.transform(assembler(features, "_features").transform(df))
    return scored.withColumn("prediction", F.col("_prediction")) \
        .withColumn("prob_pos", F.coalesce(F.get(vector_to_array("_probability"), F.lit(1)), F.lit(0.0))) \
        .drop("_features", "_prediction", "_probability", "_raw")


def save_model(model: DecisionTreeClassificationModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> DecisionTreeClassificationModel:
    return DecisionTreeClassificationModel.load(path)


def saved_tree_nodes(spark: SparkSession, path: str, features: Sequence[str]) -> DataFrame:
    """Node rows of a saved tree, read back from its Parquet node data.

    Layout: ``node_id`` (0 is the root), ``feature`` and ``threshold`` on inner
    nodes (value <= threshold goes to ``left_id``), ``leaf_class`` on leaves,
    ``n_train`` training rows reaching the node and its ``impurity``.
    """
    data = spark.read.parquet(f"{path}/data")
    names = F.array(*[F.lit(f) for f in features])
    inner = F.col("leftChild") >= 0
    return data.select(
        F.col("id").cast("int").alias("node_id"),
        F.when(inner, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(inner, F.element_at(F.col("split.leftCategoriesOrThreshold"), 1)).alias("threshold"),
        F.when(inner, F.col("leftChild")).cast("int").alias("left_id"),
        F.when(inner, F.col("rightChild")).cast("int").alias("right_id"),
        F.when(~inner, F.col("prediction")).cast("int").alias("leaf_class"),
        F.col("rawCount").cast("bigint").alias("n_train"),
        F.col("impurity").cast("double").alias("impurity"))


def importance_rows(spark: SparkSession, model: DecisionTreeClassificationModel,
                    features: Sequence[str]) -> DataFrame:
    """One row per feature: normalised impurity-decrease importance and its rank (ties by name)."""
    imp = model.featureImportances.toArray().tolist()
    ordered = sorted(zip(features, imp), key=lambda p: (-p[1], p[0]))
    rank = {name: i + 1 for i, (name, _) in enumerate(ordered)}
    rows = [(name, float(value), rank[name]) for name, value in zip(features, imp)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


TREE_SCHEMA = ("model_id bigint, steps int, feature array<int>, threshold array<double>, left array<int>, "
               "right array<int>, leaf array<double>")


def stored_trees(tree_nodes: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row per stored tree: its nodes as parallel arrays, root first, and the length of its longest path.

    A node's ``feature`` is its place in ``features``, -1 on a leaf; ``left`` and
    ``right`` are places in the arrays, -1 where the child is missing. A tree must fit in
    a task's memory; how many there are doesn't matter.
    """
    import numpy as np
    import pyarrow as pa

    names = list(features)

    def pack(nodes: pa.Table) -> pa.Table:
        nodes = nodes.sort_by("node_id")
        unknown = set(nodes["feature"].to_pylist()) - set(names) - {None}
        if unknown:
            raise ValueError(f"stored tree reads unknown columns {sorted(unknown)}")
        ids = nodes["node_id"].to_numpy()
        feature = np.array([-1 if f is None else names.index(f) for f in nodes["feature"].to_pylist()])

        def places(column: str):
            wanted = nodes[column].cast(pa.int64()).fill_null(-1).to_numpy()
            at = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
            return np.where(ids[at] == wanted, at, -1)

        left, right = places("left_id"), places("right_id")
        level, steps = np.flatnonzero(ids == 0)[:1], 0
        while len(level := level[feature[level] >= 0]) and steps < len(ids):
            level = np.unique(np.concatenate((left[level], right[level])))
            level, steps = level[level >= 0], steps + 1
        columns = [feature, nodes["threshold"], left, right, nodes["leaf_class"].cast(pa.float64())]
        kinds = [pa.int32(), pa.float64(), pa.int32(), pa.int32(), pa.float64()]
        return pa.table([nodes["model_id"][:1], pa.array([steps], pa.int32()),
                         *(pa.array([c.tolist() if isinstance(c, np.ndarray) else c.to_pylist()], pa.list_(k))
                           for c, k in zip(columns, kinds))],
                        ["model_id", "steps", "feature", "threshold", "left", "right", "leaf"])

    columns = ["model_id", "node_id", "feature", "threshold", "left_id", "right_id", "leaf_class"]
    distinct = tree_nodes.select(*columns).dropDuplicates(["model_id", "node_id"])
    return distinct.groupBy("model_id").applyInArrow(pack, TREE_SCHEMA)


def tree_slices(trees: DataFrame, most: int) -> Iterator[str]:
    """The stored trees as JSON arrays of about ``most`` bytes each (a larger tree makes one of its own)."""
    held, size = [], 0
    for row in trees.select(F.to_json(F.struct("*")).alias("tree")).orderBy("model_id").toLocalIterator():
        if held and size + len(row.tree) > most:
            yield f"[{','.join(held)}]"
            held, size = [], 0
        held.append(row.tree)
        size += len(row.tree)
    if held:
        yield f"[{','.join(held)}]"


def score_with_stored_trees(df: DataFrame, trees: DataFrame, features: Sequence[str], keep: Sequence[str],
                            most: int = 8 << 20) -> DataFrame:
    """One row per input row and stored tree: ``(*keep, model_id, prediction)``.

    A row follows ``left`` when its value <= threshold, else ``right``, from the
    root to a leaf; a null value or a missing node on the path gives a null prediction. ``trees`` is a
    written ``stored_trees`` table. Every task gets the trees as one constant of up to ``most``
    bytes and the rows don't move; more trees than that take further passes.
    """
    values = F.array(*[F.col(c).cast("double") for c in features])
    rows = df.select(*keep, values.alias("_values"))

    def leaf(tree: Column) -> Column:
        def step(at: Column, _: Column) -> Column:
            feature = F.get(tree["feature"], at)
            value = F.get("_values", feature)
            below = F.when(value <= F.get(tree["threshold"], at), F.get(tree["left"], at)).otherwise(F.get(tree["right"], at))
            return F.when(feature < 0, at).when(value.isNull(), -1).otherwise(below)

        at = F.aggregate(F.sequence(F.lit(1), tree["steps"]), F.lit(0), step)
        return F.struct(tree["model_id"].alias("model_id"), F.get(tree["leaf"], at).alias("prediction"))

    scored = []
    for part in tree_slices(trees, most):
        constant = F.from_json(F.lit(part), f"array<struct<{TREE_SCHEMA.replace(' ', ':').replace(',:', ',')}>>")
        scored.append(rows.select(*keep, F.inline(F.transform(constant, leaf))))
    none = rows.select(*keep, F.lit(None).cast("bigint").alias("model_id"), F.lit(None).cast("double").alias("prediction")).limit(0)
    return reduce(DataFrame.union, scored) if scored else none
