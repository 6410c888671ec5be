"""Folder layout for streaming plans."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from thermopeak.session import resolve_work_folder


@dataclass(frozen=True)
class Places:
    """A job's output and checkpoint paths, plus the input folder used to test restarts."""

    output: str
    checkpoint: str
    inbox: str

    @classmethod
    def under(cls, spark: SparkSession, work_dir: str | None) -> "Places":
        """Build the paths under ``work_dir``, or under a new work folder if none is given."""
        folder = resolve_work_folder(spark, work_dir)
        return cls(f"{folder}/output", f"{folder}/checkpoint", f"{folder}/inbox")
