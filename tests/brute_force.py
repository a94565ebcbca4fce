"""Naive, element-wise reference implementations of the pixel operations. They share no code with the library."""

import math
import zlib
from decimal import ROUND_FLOOR, Decimal, localcontext

import numpy as np

from tests.helpers import read_table_rows

BANDS = ("02", "03", "04")


def get_valid_cubes(data_dir: str, side: int | None = None) -> dict[str, np.ndarray]:
    cubes = {}
    for row in read_table_rows(data_dir, "patch_cubes"):
        height, width, pixels = (
            row["height"] or 0,
            row["width"] or 0,
            row["pixels"] or [],
        )
        has_valid_shape = (
            height > 0
            and width > 0
            and len(pixels) == height * width * 3
            and side in (None, height, width)
        )
        if (
            has_valid_shape
            and (side is None or height == width)
            and all(v is not None and 0 <= v <= 65535 for v in pixels)
        ):
            cubes[row["image_prefix"]] = np.array(pixels).reshape(height, width, 3)
    return cubes


def get_list_keys(data_dir: str, list_name: str) -> set[str]:
    return {
        row["image_prefix"]
        for row in read_table_rows(data_dir, "key_lists")
        if row["list_name"] == list_name
    } - {None}


def get_patch_keys(data_dir: str) -> set[str]:
    paths = {row["file_path"] for row in read_table_rows(data_dir, "metadata_files")}
    return {
        key
        for key in (path.split("/")[0] for path in paths)
        if f"{key}/{key}_labels_metadata.json" in paths
    }


def get_valid_lines(data_dir: str, dataset: str) -> list[dict]:
    lines = sorted(
        read_table_rows(data_dir, "split_rows"), key=lambda line: line["line_no"]
    )
    return [
        {**line, "key": line["image_uri"].split("/")[-1].replace(".png", "")}
        for line in lines
        if line["dataset"] == dataset
        and line["image_uri"]
        and line["set_name"] in ("TRAIN", "VALIDATION", "TEST")
    ]


def get_first_line_by_key(data_dir: str, dataset: str) -> dict[str, dict]:
    return {line["key"]: line for line in reversed(get_valid_lines(data_dir, dataset))}


def read_tiff(payload: bytes | None) -> np.ndarray | None:
    def read_uint(offset: int, size: int) -> int:
        return int.from_bytes(payload[offset : offset + size], "little")

    if not payload or payload[:4] != b"II*\x00":
        return None
    entry_offsets = range(
        read_uint(4, 4) + 2,
        read_uint(4, 4) + 2 + 12 * read_uint(read_uint(4, 4), 2),
        12,
    )
    tags = {read_uint(offset, 2): read_uint(offset + 8, 4) for offset in entry_offsets}
    if (
        tags.get(259) != 1
        or 273 not in tags
        or tags[273] + 2 * tags[256] * tags[257] > len(payload)
    ):
        return None
    values = [read_uint(tags[273] + 2 * i, 2) for i in range(tags[256] * tags[257])]
    return np.array(values).reshape(tags[257], tags[256])


def get_latest_bands(band_rows: list[dict]) -> dict[tuple[str, str], np.ndarray | None]:
    """Decode the latest version of each expected band file that is present, keyed by (folder, band)."""
    payloads = {
        row["file_path"]: row["payload"]
        for row in sorted(band_rows, key=lambda row: row["modified_at"])
    }
    expected_paths = {
        f"{key}/{key}_B{band}.tif": (key, band)
        for key in get_patch_folders(band_rows)
        for band in BANDS
    }
    return {
        expected_paths[path]: read_tiff(payload)
        for path, payload in payloads.items()
        if path in expected_paths
    }


def get_patch_folders(band_rows: list[dict]) -> set[str]:
    return {
        row["file_path"].split("/")[0] for row in band_rows if "/" in row["file_path"]
    }


def assemble_complete_cubes(band_rows: list[dict]) -> dict[str, np.ndarray]:
    planes, cubes = get_latest_bands(band_rows), {}
    for key in get_patch_folders(band_rows):
        patch_planes = [planes.get((key, band)) for band in BANDS]
        if all(
            plane is not None and plane.shape == patch_planes[0].shape
            for plane in patch_planes
        ):
            cubes[key] = np.dstack(patch_planes)
    return cubes


def compute_band_totals(band_rows: list[dict]) -> list[dict]:
    totals = []
    for band in BANDS:
        planes = [
            plane
            for (_, plane_band), plane in get_latest_bands(band_rows).items()
            if plane_band == band and plane is not None
        ]
        if planes:
            n_pixels = sum(plane.size for plane in planes)
            pixel_sum = sum(plane.sum() for plane in planes)
            stats = {
                "num_images": len(planes),
                "n_pixels": n_pixels,
                "pixel_sum": pixel_sum,
                "mean": pixel_sum / n_pixels,
            }
            totals.append({"band": band, **stats})
    return totals


def read_png(content: bytes) -> np.ndarray:
    assert content[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, start = {}, 8
    while start < len(content):
        end = start + 8 + int.from_bytes(content[start : start + 4])
        assert zlib.crc32(content[start + 4 : end]) == int.from_bytes(
            content[end : end + 4]
        )
        chunks[content[start + 4 : start + 8]], start = (
            content[start + 8 : end],
            end + 4,
        )
    assert list(chunks) == [b"IHDR", b"IDAT", b"IEND"] and chunks[b"IHDR"][8:] == bytes(
        [16, 2, 0, 0, 0]
    )
    width = int.from_bytes(chunks[b"IHDR"][:4])
    height = int.from_bytes(chunks[b"IHDR"][4:8])
    raw = zlib.decompress(chunks[b"IDAT"])
    rows = [bytes(6 * width)]
    for start in range(0, len(raw), 6 * width + 1):
        predictors = {0: rows[0], 2: rows[-1]}[raw[start]]
        rows.append(
            bytes(
                (delta + predictor) % 256
                for delta, predictor in zip(raw[start + 1 :], predictors)
            )
        )
    return np.frombuffer(b"".join(rows[1:]), ">u2").reshape(height, width, 3)


def rotate(image: np.ndarray, degrees: float) -> np.ndarray:
    def reflect_index(index: int, size: int) -> int:
        while size > 1 and not 0 <= index < size:
            index = -index if index < 0 else 2 * (size - 1) - index
        return index if size > 1 else 0

    height, width, _ = image.shape
    sine = math.sin(math.radians(degrees))
    cosine = math.cos(math.radians(degrees))
    result = np.zeros(image.shape)
    for y, x in np.ndindex(height, width):
        u, v = x - (width - 1) / 2, y - (height - 1) / 2
        src_x = (width - 1) / 2 + u * cosine - v * sine
        src_y = (height - 1) / 2 + u * sine + v * cosine
        for neighbor_y in (math.floor(src_y), math.floor(src_y) + 1):
            for neighbor_x in (math.floor(src_x), math.floor(src_x) + 1):
                weight = (1 - abs(src_y - neighbor_y)) * (1 - abs(src_x - neighbor_x))
                result[y, x] += (
                    weight
                    * image[
                        reflect_index(neighbor_y, height),
                        reflect_index(neighbor_x, width),
                    ]
                )
    return result


def augment(
    image: np.ndarray, flip_mode: str | None, angle: float | None
) -> np.ndarray:
    image = image[:, ::-1] if flip_mode in ("horizontal", "both") else image
    image = image[::-1] if flip_mode in ("vertical", "both") else image
    return image if angle is None else rotate(image, angle)


def resize(image: np.ndarray, side: int | None = None) -> np.ndarray:
    def cubic_kernel(t: float) -> float:
        return (
            1.25 * t**3 - 2.25 * t**2 + 1
            if t <= 1
            else -0.75 * t**3 + 3.75 * t**2 - 6 * t + 3
        )

    def resample_rows(values: np.ndarray) -> np.ndarray:
        old_size = len(values)
        new_size = side or -(-len(values) * 224 // 120)
        positions = [
            (index + 0.5) * old_size / new_size - 0.5 for index in range(new_size)
        ]
        taps = [
            [(math.floor(pos) + offset, pos) for offset in (-1, 0, 1, 2)]
            for pos in positions
        ]
        return np.array(
            [
                sum(
                    cubic_kernel(abs(i - pos)) * values[min(max(i, 0), old_size - 1)]
                    for i, pos in row_taps
                )
                for row_taps in taps
            ]
        )

    return (
        resample_rows(resample_rows(image).swapaxes(0, 1)).swapaxes(0, 1).clip(0, 65535)
    )


def mean_and_std(values: np.ndarray) -> tuple[Decimal, Decimal]:
    with localcontext(prec=70):
        samples = values.ravel().tolist()
        variance_numerator = (
            len(samples) * sum(x * x for x in samples) - sum(samples) ** 2
        )
        return Decimal(sum(samples)) / len(samples), Decimal(
            variance_numerator
        ).sqrt() / len(samples)


def rescale_band(plane: np.ndarray, mean: Decimal, std: Decimal) -> np.ndarray:
    """Rescale a band to the given mean and std at 70-digit precision, then floor and clip to [0, 255]."""
    source_mean, source_std = mean_and_std(plane)
    with localcontext(prec=70):
        rescaled = {
            v: (v - source_mean) / source_std * std + mean if source_std else mean
            for v in np.unique(plane).tolist()
        }
        floored = {
            v: int((scaled + Decimal("1e-50")).to_integral(ROUND_FLOOR))
            for v, scaled in rescaled.items()
        }
    return np.vectorize(floored.get)(plane).clip(0, 255)


def compute_layer_outputs(model: dict, image: np.ndarray) -> list[np.ndarray]:
    values, outputs = (image - model["band_means"]) / model["band_stds"], []
    for layer in model["layers"]:
        shape = layer["shape"]
        is_dense = layer["kind"] == "dense"
        if (
            values.size != shape[0]
            if is_dense
            else np.less(values.shape[:2], shape[:2]).any()
        ):
            break
        if layer["kind"] == "pool":
            rows, columns = (range(0, side - 1, 2) for side in values.shape[:2])
            values = np.array(
                [
                    [values[y : y + 2, x : x + 2].max(axis=(0, 1)) for x in columns]
                    for y in rows
                ]
            )
            outputs.append(values)
            continue
        weights = np.reshape(layer["weights"], (-1, shape[-1]))
        if is_dense:
            values = values.ravel() @ weights
        else:
            rows, columns = (
                range(side - kernel_size + 1)
                for side, kernel_size in zip(values.shape, shape[:2])
            )
            values = [
                [
                    values[y : y + shape[0], x : x + shape[1]].ravel() @ weights
                    for x in columns
                ]
                for y in rows
            ]
        values = np.array(values) + layer["bias"]
        values = values if is_dense and layer is model["layers"][-1] else values.clip(0)
        outputs.append(values)
    return outputs


def predict_probability(model: dict, image: np.ndarray) -> float:
    return 1 / (1 + math.exp(-compute_layer_outputs(model, image)[-1][0]))


def backbone_features(backbone: dict, image: np.ndarray) -> np.ndarray:
    resized = np.rint(resize(image, backbone["input_side"]).round(8))
    scaled = (
        np.rint((resized - resized.min()) * 255 / (np.ptp(resized) or 1)) / 127.5 - 1
    )
    return compute_layer_outputs(backbone | {"band_means": 0, "band_stds": 1}, scaled)[
        -1
    ].mean(axis=(0, 1))


def log_loss(labels: list[int], scores: list[float]) -> float:
    clipped = np.clip(scores, 1e-7, 1 - 1e-7)
    return float(
        np.mean(
            [
                -math.log(score if label else 1 - score)
                for label, score in zip(labels, clipped)
            ]
        )
    )


def is_within_binomial_tolerance(count: int, trials: int, probability: float) -> bool:
    """Return whether a count is within five standard deviations of the binomial mean."""
    return (
        abs(count - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )
