"""Helpers for building small test tables and files and for comparing results."""

import io
import struct
import tarfile
import uuid
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from skyquilt.schemas import TABLE_SCHEMAS

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_NUMBERS = pa.list_(pa.float64())
_LAYER_TYPE = pa.struct(
    {
        "kind": _TEXT,
        "shape": pa.list_(pa.int32()),
        "weights": _NUMBERS,
        "bias": _NUMBERS,
    }
)
_JSON_FILE_COLUMNS = {"file_path": _TEXT, "modified_at": _TIME, "body": _TEXT}
_TABLE_COLUMNS = {
    "archive_files": {
        "archive_name": _TEXT,
        "received_at": _TIME,
        "payload": pa.binary(),
    },
    "band_files": {
        "file_path": _TEXT,
        "scene": _TEXT,
        "modified_at": _TIME,
        "payload": pa.binary(),
    },
    "metadata_files": _JSON_FILE_COLUMNS,
    "experiment_files": _JSON_FILE_COLUMNS,
    "key_lists": {"list_name": _TEXT, "image_prefix": _TEXT},
    "land_classes": {"class_name": _TEXT, "old_spelling": _TEXT},
    "patch_cubes": {
        "image_prefix": _TEXT,
        "scene": _TEXT,
        "height": pa.int32(),
        "width": pa.int32(),
        "pixels": pa.list_(pa.int32()),
    },
    "split_rows": {
        "line_no": pa.int64(),
        **dict.fromkeys(("dataset", "set_name", "image_uri", "class_label"), _TEXT),
    },
    "predictions": {
        **dict.fromkeys(("experiment_name", "set_name", "image_prefix"), _TEXT),
        "y_actual": pa.int32(),
        "y_prob": pa.float64(),
    },
    "saved_models": {
        "model_name": _TEXT,
        "band_means": _NUMBERS,
        "band_stds": _NUMBERS,
        "layers": pa.list_(_LAYER_TYPE),
    },
    "pretrained_backbones": {
        "model_name": _TEXT,
        "input_side": pa.int32(),
        "layers": pa.list_(_LAYER_TYPE),
    },
    "classify_requests": {
        "request_id": pa.int64(),
        "received_at": _TIME,
        "body": _TEXT,
    },
    "request_timings": {
        "request_id": pa.int64(),
        "received_at": _TIME,
        **dict.fromkeys(
            ("processing_time", "inference_time", "request_time"), pa.float64()
        ),
    },
}


def timestamp_at(seconds: float) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def write_tables(output_dir: Path, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table. Repeated calls simulate incremental loads."""
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(_TABLE_COLUMNS[name], row)) for row in rows],
            pa.schema(_TABLE_COLUMNS[name]),
        )
        (output_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
        pq.write_table(
            table, output_dir / f"{name}.parquet" / f"part-{uuid.uuid4().hex}.parquet"
        )
    return str(output_dir)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def write_reordered_tables(data_dir: str, output_dir: Path, *table_names: str) -> str:
    """Copy the named tables with their rows reversed and distributed round-robin across three files."""
    for name in table_names:
        rows = [
            tuple(row.values()) for row in reversed(read_table_rows(data_dir, name))
        ]
        for start in range(3):
            write_tables(output_dir, **{name: rows[start::3]})
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(query).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def latest_write_folder(table_path: Path) -> Path:
    """Return the directory of the table's latest successful write."""
    return max(table_path.glob("*/_SUCCESS")).parent


def read_parquet_rows(table_path: Path, partition: str = "") -> list[dict]:
    return pq.read_table(
        latest_write_folder(table_path) / partition, partitioning=None
    ).to_pylist()


def read_rejected_rows(table_path: Path) -> list[dict]:
    return read_parquet_rows(table_path, "status=rejected")


def read_csv_rows(table_path: Path) -> list[dict]:
    """Read a CSV table as strings, using DuckDB to stay independent of the library's reader."""
    relation = duckdb.read_csv(
        f"{latest_write_folder(table_path)}/*.csv",
        header=True,
        all_varchar=True,
        sep=",",
    )
    return relation.to_arrow_table().to_pylist()


def get_file_mtimes(root_dir: Path) -> dict[str, int]:
    """Return the modification time of every file under a directory, keyed by relative path."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in root_dir.rglob("*")
        if path.is_file()
    }


def _to_python_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    return value.tolist() if isinstance(value, (np.ndarray, np.generic)) else value


def _is_close(actual: object, expected: object) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return abs(actual - expected) <= 1e-9 * max(1e-3, abs(expected)) or (
            np.isnan(actual) and np.isnan(expected)
        )
    return False


def assert_rows_equal(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that rows and columns match, ignoring row order. Doubles use a relative tolerance of 1e-9."""

    def sort_rows(rows: list[dict]) -> list[dict]:
        def sort_key(row: dict) -> tuple:
            exact_values = [
                repr(value)
                for value in row.values()
                if not isinstance(value, (float, list, type(None)))
            ]
            return exact_values, [
                value for value in row.values() if isinstance(value, float)
            ]

        return sorted(
            (
                {name: _to_python_value(value) for name, value in row.items()}
                for row in rows
            ),
            key=sort_key,
        )

    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert list(actual_row) == list(
            expected_row
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        for name, value in expected_row.items():
            assert _is_close(
                actual_row[name], value
            ), f"{name}: {actual_row[name]!r:.200} != {value!r:.200} in {actual_row!r:.200}"


def make_tiff(
    plane: np.ndarray, compression: int = 1, directory_first: bool = True
) -> bytes:
    strip, (height, width) = plane.astype("<u2").tobytes(), plane.shape
    tags = {
        256: width,
        257: height,
        258: 16,
        259: compression,
        273: 8 + 66 * directory_first,
    }
    entries = b"".join(
        struct.pack("<HHII", tag, 4 if tag == 273 else 3, 1, value)
        for tag, value in tags.items()
    )
    directory = struct.pack("<H", len(tags)) + entries + bytes(4)
    if directory_first:
        return b"II*\x00" + struct.pack("<I", 8) + directory + strip
    return b"II*\x00" + struct.pack("<I", 8 + len(strip)) + strip + directory


def make_tar(members: list[tuple[str, bytes | None]], mode: str = "w") -> bytes:
    """Build a tar archive. Members whose content is None become directories."""
    stream = io.BytesIO()
    with tarfile.open(fileobj=stream, mode=mode) as archive:
        for name, content in members:
            info = tarfile.TarInfo(name)
            info.type, info.size = (
                tarfile.DIRTYPE if content is None else tarfile.REGTYPE
            ), len(content or b"")
            archive.addfile(info, io.BytesIO(content or b""))
    return stream.getvalue()


def make_npz(members: list[tuple[str, np.ndarray | bytes]]) -> bytes:
    stream = io.BytesIO()
    with zipfile.ZipFile(stream, "w") as archive:
        for name, content in members:
            with archive.open(name, "w") as member:
                if isinstance(content, bytes):
                    member.write(content)
                else:
                    np.save(member, content)
    return stream.getvalue()


def make_cube_row(key: str, image: np.ndarray) -> tuple:
    return key, "scene", *image.shape[:2], image.ravel().tolist()
