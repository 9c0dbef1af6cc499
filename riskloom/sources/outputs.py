"""Publish versioned outputs so that a job can be safely interrupted and rerun.

An output is a directory of numbered versions, `<output>/version=<n>`. Each run writes the next version and
commits it with a `_SUCCESS` marker, and readers use the latest committed version. A rerun therefore replaces
the result atomically, an interrupted run leaves the previous result in place, and nothing is deleted.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.features import FeatureFrame, to_column_name
from riskloom.sources.csv_files import WRITE_OPTIONS, read_exported_csv
from riskloom.sources.filesystem import HadoopPath

_log = logging.getLogger(__name__)

VERSION_COL = "version"
SUCCESS_MARKER = "_SUCCESS"

_FEATURE_INDEX_FILE = "_features.json"
# Higher levels take twice as long on numeric data and produce only slightly smaller files.
_GZIP_LEVEL = "FOUR"
_VERSION_DIR_PATTERN = re.compile(rf"{VERSION_COL}=(\d+)")


def add_date_suffix(name: str, run_date: date | None = None) -> str:
    """Return `<name>_YYYYMMDD` for `run_date`, which defaults to today."""
    return f"{name}_{run_date or date.today():%Y%m%d}"


def _list_versions(spark: SparkSession, output: str) -> list[int]:
    """List all version numbers, committed or not, newest first."""
    matches = map(_VERSION_DIR_PATTERN.fullmatch, HadoopPath(spark, output).children())
    return sorted((int(match[1]) for match in matches if match), reverse=True)


def find_latest_version(spark: SparkSession, output: str) -> str | None:
    """Return the directory of an output's latest committed version, or None if there is none."""
    version_dirs = (
        f"{output}/{VERSION_COL}={version}" for version in _list_versions(spark, output)
    )
    return next(
        (
            path
            for path in version_dirs
            if HadoopPath(spark, f"{path}/{SUCCESS_MARKER}").exists()
        ),
        None,
    )


def get_published_path(spark: SparkSession, output: str) -> str:
    """Return the directory to read an output from. Raises if no version has been committed."""
    version_dir = find_latest_version(spark, output)
    if version_dir is None:
        raise FileNotFoundError(f"Nothing complete has been published at {output}")
    return version_dir


@contextmanager
def new_version(spark: SparkSession, output: str, subfolder: str = "") -> Iterator[str]:
    """Yield the directory for an output's next version, and write its success marker if the block succeeds."""
    version_dir = f"{output}/{VERSION_COL}={max(_list_versions(spark, output), default=0) + 1}/{subfolder}".rstrip(
        "/"
    )
    yield version_dir
    HadoopPath(spark, f"{version_dir}/{SUCCESS_MARKER}").write_text("")
    _log.info("Published %s", version_dir)


def write_rows(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    compression: str | None = None,
) -> None:
    """Write a DataFrame as `parquet` or as `csv` with a header, leaving the success marker to `new_version`."""
    options = WRITE_OPTIONS if file_format == "csv" else {}
    writer = df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    if compression:
        writer = writer.option("compression", compression).option(
            "zlib.compress.level", _GZIP_LEVEL
        )
    writer.options(**options).save(path, file_format)


def publish(df: DataFrame, output: str, file_format: str = "parquet") -> str:
    """Write a DataFrame as the next version of an output and return that version's directory."""
    with new_version(df.sparkSession, output) as version_dir:
        write_rows(df, version_dir, file_format)
    return version_dir


def publish_features(
    table: FeatureFrame,
    output: str,
    file_format: str = "parquet",
    compression: str | None = None,
) -> str:
    """Publish a feature table with an index file recording its format, schema and column-to-feature mapping."""
    spark = table.frame.sparkSession
    wide_df = table.wide()
    index = {
        "format": file_format,
        "schema": wide_df.schema.toDDL(),
        "features": {to_column_name(name): name for name in table.names},
    }
    with new_version(spark, output) as version_dir:
        write_rows(wide_df, version_dir, file_format, compression)
        HadoopPath(spark, f"{version_dir}/{_FEATURE_INDEX_FILE}").write_text(
            json.dumps(index, indent=1)
        )
    return version_dir


def read_features(spark: SparkSession, output: str) -> FeatureFrame:
    """Read the latest feature table published at `output`."""
    version_dir = get_published_path(spark, output)
    index = json.loads(
        HadoopPath(spark, f"{version_dir}/{_FEATURE_INDEX_FILE}").read_text()
    )
    schema = StructType.fromDDL(index["schema"])
    is_csv = index["format"] == "csv"
    wide_df = (
        read_exported_csv(spark, version_dir, schema)
        if is_csv
        else spark.read.schema(schema).parquet(version_dir)
    )
    return FeatureFrame.from_wide(wide_df, list(index["features"].values()))
