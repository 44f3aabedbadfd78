"""One saved unit from raw line to class value, and the upload that it writes.

``fit_workflow`` builds the chain of decoding, discretizing, selecting and voting
from stored training examples. Balancing the classes is part of fitting alone, so
the saved chain never drops or repeats a line.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skewlearn.operators import models, sampling
from skewlearn.operators.discretize import MDLPDiscretizer
from skewlearn.operators.saving import SavedModel
from skewlearn.operators.selection import MRMRSelector
from skewlearn.plans import scan
from skewlearn.plans.store import run_folder, write_read
from skewlearn.plans.workflows import CONTACT, KEYS, MAX_BINS, class_counts
from skewlearn.sources import decode, tables


class LineDecoder(SavedModel):
    """Turns raw lines into examples by a fixed catalog; lines that do not decode are left out."""

    tables = ("catalog",)

    def __init__(self, catalog: DataFrame):
        super().__init__()
        self.catalog = catalog

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return decode.examples(decode.decode_lines(dataset, self.catalog))


class ForestVote(SavedModel):
    """The class value that most trees choose, as the header declares it: line_id, dataset, predicted."""

    tables, models = ("classes",), {"forest": RandomForestClassificationModel}

    def __init__(self, classes: DataFrame, forest: RandomForestClassificationModel):
        super().__init__()
        self.classes, self.forest = classes, forest

    def _transform(self, dataset: DataFrame) -> DataFrame:
        votes = models.hard_vote(self.forest, dataset, "bins", keep=["line_id", "dataset"])
        value = F.get("domain", F.col("prediction").cast("int"))
        return votes.join(self.classes, "dataset").select("line_id", "dataset", value.alias("predicted"))


def fit_workflow(examples: DataFrame, catalog: DataFrame, folder: str, k: int = 80, balance: bool = True, **forest) -> PipelineModel | None:
    """Fits the whole chain on training ``examples`` of one two-class dataset; None if no rows are left to learn from.

    ``k`` features are kept of the discretized ones. With ``balance`` the majority class is thinned
    for the forest, whose further settings are those of ``models.fit_forest``. ``folder`` takes the
    reduced examples, which the trees read many times.
    """
    fit = examples.where("label >= 0")
    cuts = MDLPDiscretizer(MAX_BINS, KEYS).fit(fit)
    binned = cuts.transform(fit)
    ranking = MRMRSelector(k, KEYS).fit(binned)
    reduced = write_read(ranking.transform(binned).select("line_id", "label", "bins"), folder)
    train = sampling.undersample(reduced, "line_id") if balance else reduced
    if train.isEmpty():
        return None
    dataset = examples.select("dataset").first()[0]
    learned = models.fit_forest(models.with_class_count(train, class_counts(catalog).get(dataset, 0)), "bins", **forest)
    classes = catalog.where("role = 'output'").select("dataset", "domain")
    return PipelineModel([LineDecoder(catalog), cuts, ranking, ForestVote(classes, learned)])


def write_submission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whole job: fit the balanced contact forest, save it, and let the loaded copy answer the raw test lines.

    Stores the workflow, the test lines that do not decode, and the answers as CSV files for upload.
    """
    folder = run_folder(spark, "write_submission")
    found = scan.decode_and_store(spark, sf_dir, "write_submission", f"dataset = '{CONTACT}' and split = 'tra'")
    fitted = fit_workflow(found.examples, found.catalog, f"{folder}/reduced", n_trees=10, impurity="gini", max_depth=20, max_bins=32)
    if fitted is None:
        return spark.createDataFrame([], "line_id bigint, predicted string")
    fitted.save(f"{folder}/workflow")
    loaded = PipelineModel.load(f"{folder}/workflow")
    lines = tables.data_lines(spark, sf_dir).where((F.col("dataset") == CONTACT) & (F.col("split") == "tst"))
    decode.quarantine(decode.decode_lines(lines, found.catalog)).write.parquet(f"{folder}/quarantine")
    answers = write_read(loaded.transform(lines).select("line_id", "predicted"), f"{folder}/answers")
    answers.write.option("header", True).csv(f"{folder}/upload")
    return answers
