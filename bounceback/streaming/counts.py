"""Running counts of visits and prediction outcomes."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bounceback.functions.times import month_start
from bounceback.operators.cases import join_scores_to_admissions
from bounceback.operators.cohort import LABEL, index_admissions
from bounceback.operators.confusion import CONFUSION_CELLS, confusion_count_aggs
from bounceback.streaming.base import StaticLookupTable, StreamJob


class RunningTotals(StreamJob):
    """Maintains a small table of running totals, incremented by each micro-batch.

    Storing the totals in a table rather than in streaming state keeps adaptive query execution
    enabled and avoids tying the checkpoint to a fixed number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, name: str, columns: str, *key: str
    ):
        super().__init__(spark, folder)
        self._key = list(key)
        self._totals = self._keyed_table(name, columns, *key)

    @abstractmethod
    def tally(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into totals per key."""

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        existing_df = self._totals.read(before=batch_id)
        sums = (
            F.sum(name).alias(name)
            for name in existing_df.columns
            if name not in self._key
        )
        totals = (
            self.tally(batch_df)
            .withColumn("is_touched", F.lit(True))
            .unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self._key)
            .agg(*sums, F.bool_or("is_touched").alias("is_touched"))
        )
        self._totals.merge(batch_id, totals.where("is_touched"))

    def result(self) -> DataFrame:
        return self._totals.read()


class DailyClassCounts(RunningTotals):
    """Counts total and open encounters per day and encounter class."""

    source_table = "encounters"

    def __init__(self, spark: SparkSession, folder: str):
        columns = "visit_date date, encounterclass string, encounter_count long, open_count long"
        super().__init__(
            spark, folder, "daily_counts", columns, "visit_date", "encounterclass"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.where(
            F.isnotnull("start_time") & F.isnotnull("encounterclass")
        ).select(
            F.col("start_time").cast("date").alias("visit_date"),
            "encounterclass",
            "stop_time",
        )

    def tally(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.groupBy("visit_date", "encounterclass").agg(
            F.count("*").alias("encounter_count"),
            F.count_if(F.isnull("stop_time")).alias("open_count"),
        )


class ScoreMonitor(RunningTotals):
    """Tracks a confusion matrix per model and scoring month against static ``encounters``."""

    source_table = "risk_scores"
    needs = ("scored_at",)

    def __init__(self, spark: SparkSession, folder: str, encounters: DataFrame):
        columns = (
            "model_name string, score_month date, "
            "tp long, fp long, fn long, tn long, score_sum double"
        )
        super().__init__(
            spark, folder, "monthly_outcomes", columns, "model_name", "score_month"
        )
        self._labels = StaticLookupTable(
            lambda: index_admissions(encounters).select("id", LABEL), "id"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        valid_df = df.where(F.isnotnull("scored_at"))
        return valid_df.withColumn("score_month", month_start(F.col("scored_at")))

    def tally(self, batch_df: DataFrame) -> DataFrame:
        labels = self._labels.find(batch_df.select(F.col("encounter").alias("id")))
        return (
            join_scores_to_admissions(batch_df, labels)
            .groupBy("model_name", "score_month")
            .agg(*confusion_count_aggs(), F.sum("score").alias("score_sum"))
        )

    def result(self) -> DataFrame:
        mean_score = F.col("score_sum") / sum(map(F.col, CONFUSION_CELLS))
        return super().result().withColumn("mean_score", mean_score).drop("score_sum")
