"""Shared storage for intermediate results, so that they survive executor loss."""

import tempfile
import uuid
from typing import Self

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Observation, SparkSession

_ROWS_PER_TASK = 100_000


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        root = tempfile.mkdtemp(prefix="skyquilt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def resolve_output_folder(
    spark: SparkSession, out_dir: str | None, purpose: str
) -> str:
    """Return ``out_dir`` if provided, otherwise a unique folder path in shared storage."""
    if out_dir is not None:
        return str(out_dir).rstrip("/")
    return f"{shared_root(spark)}/skyquilt/{purpose}-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def compact_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce a DataFrame of at most ``max_rows`` narrow rows to avoid running many nearly empty tasks."""
    return df.coalesce(
        max(df.sparkSession.sparkContext.defaultParallelism, max_rows // _ROWS_PER_TASK)
    )


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once as a reliable checkpoint, for results that several steps reuse."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_aggregates(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Like ``checkpoint_rows``, but also return the values of global aggregates computed in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint_rows(
        df.observe(
            observation, *[agg.alias(f"total{i}") for i, agg in enumerate(aggregates)]
        )
    )
    return checkpointed_df, [
        observation.get[f"total{i}"] for i in range(len(aggregates))
    ]


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Like ``checkpoint_rows``, but write Parquet so that later steps can prune the columns of wide rows."""
    spark = df.sparkSession
    folder = resolve_output_folder(spark, None, "table")
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


class ManagedBroadcast:
    """A broadcast variable serialized with cloudpickle, like a task closure, so that it includes its class definitions.

    When used as a context manager, the broadcast is destroyed on exit.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def get(self) -> object:
        return cloudpickle.loads(self._broadcast.value)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._broadcast.destroy()
