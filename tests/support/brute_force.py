"""Brute-force implementations of training and workbook parsing, used to verify the Spark versions."""

import io
import re
import zipfile
from datetime import datetime, timedelta
from xml.dom.minidom import parseString

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support.workbooks import HEADERS


def read_table(data_dir, name):
    """Read a Parquet table into a pandas DataFrame."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pandas()


def read_landed_lines(data_dir):
    """Read ``landed_lines``, sorted by processing time and line ID."""
    return read_table(data_dir, "landed_lines").sort_values(
        ["processed_time", "line_id"]
    )


def extract_features(lines):
    """Return the quantity and price feature matrix, with missing values filled with 0."""
    return lines[["quantity", "unit_price"]].fillna(0).to_numpy(float)


def is_inlier(points):
    """Return a mask of the points within 1.5 IQR of the quartiles on both features."""
    q1, q3 = np.quantile(points, [0.25, 0.75], axis=0)
    return ((points >= q1 - 1.5 * (q3 - q1)) & (points <= q3 + 1.5 * (q3 - q1))).all(
        axis=1
    )


def inliers(lines):
    """Return the training features with outliers removed."""
    return extract_features(lines)[is_inlier(extract_features(lines))]


def scaler(points):
    """Return each feature's mean and scale (standard deviation, or 1 if constant)."""
    return points.mean(axis=0), np.where(
        np.ptp(points, axis=0) > 0, points.std(axis=0), 1
    )


def standardize(points):
    """Standardize the points using their own mean and scale."""
    mean, scale = scaler(points)
    return (points - mean) / scale


def assign_clusters(points, centers):
    """Return the index of each point's nearest center and the squared distance to it."""
    sq_distances = ((points[:, None] - np.asarray(centers)) ** 2).sum(axis=2)
    return sq_distances.argmin(axis=1), sq_distances.min(axis=1)


def run_lloyd(points, centers, max_iterations=300):
    """Run Lloyd's algorithm and return the centers, labels and iteration count.

    Stops when no assignment changes or after ``max_iterations``.
    """
    centers = np.array(centers, float)
    previous_labels = None
    iterations = 0
    while iterations < max_iterations:
        labels, _ = assign_clusters(points, centers)
        iterations += 1
        for label in set(labels):
            centers[label] = points[labels == label].mean(axis=0)
        if np.array_equal(labels, previous_labels):
            break
        previous_labels = labels
    return centers, labels, iterations


def find_min_inertia(points, num_clusters):
    """Return the lowest inertia across multiple random initializations."""
    distinct_points = np.unique(points, axis=0)
    rng = np.random.default_rng(0)
    starts = (rng.permutation(distinct_points)[:num_clusters] for _ in range(25))
    return min(
        assign_clusters(points, run_lloyd(points, start)[0])[1].sum()
        for start in starts
    )


def silhouette_samples(points, labels):
    """Compute each point's silhouette coefficient from all pairwise distances."""
    scores = np.zeros(len(points))
    for index, (point, label) in enumerate(zip(points, labels)):
        distances, same_cluster = (
            np.linalg.norm(points - point, axis=1),
            labels == label,
        )
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == other].mean()
                for other in np.unique(labels[~same_cluster])
            )
            scores[index] = (b - a) / max(a, b)
    return scores


def mean_silhouette(points, centers):
    """Return the mean silhouette coefficient of the clustering defined by ``centers``."""
    return silhouette_samples(points, assign_clusters(points, centers)[0]).mean()


def assert_converged(points, centers):
    """Assert that centers are sorted by descending price, then quantity, and near their cluster means."""
    sort_keys = [(-round(price, 9), round(quantity, 9)) for quantity, price in centers]
    assert sort_keys == sorted(sort_keys)
    labels, _ = assign_clusters(points, centers)
    for label, center in enumerate(centers):
        assert (labels == label).any()
        assert np.linalg.norm(points[labels == label].mean(axis=0) - center) <= 0.0101


def assert_good_fit(points, centers, num_clusters=3, slack=1.05):
    """Assert that the fit converged with inertia at most ``slack`` times the lowest found."""
    assert len(centers) == min(num_clusters, len(np.unique(points, axis=0)))
    assert_converged(points, centers)
    assert (
        assign_clusters(points, centers)[1].sum()
        <= slack * find_min_inertia(points, num_clusters) + 1e-12
    )


def assert_cluster_metrics(points, centers, rows):
    """Assert that each cluster row's ``members`` and ``inertia`` match the values for ``points``."""
    labels, sq_distances = assign_clusters(points, centers)
    for label, row in enumerate(rows):
        assert (row["cluster_no"], row["data_size"]) == (label, len(points))
        assert row["members"] == (labels == label).sum()
        assert row["inertia"] == pytest.approx(
            sq_distances[labels == label].sum(), abs=1e-9
        )


def extract_centers(rows):
    """Return an array of centers, given one row per cluster."""
    return np.array([[row["center_quantity"], row["center_price"]] for row in rows])


def get_training_slices(points):
    """Return the training slices, keyed by model name."""
    third = len(points) // 3
    return {
        "model_1": points[:third],
        "model_2": points[: 2 * third],
        "model_3": points,
    }


def read_first_sheet(content):
    """Return the first sheet's headers and non-empty rows, with cells keyed by column letters."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part, tag):
        part_exists = f"xl/{part}" in archive.namelist()
        return (
            parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if part_exists
            else []
        )

    def get_text(node, tag):
        return "".join(
            t.data for e in node.getElementsByTagName(tag) for t in e.childNodes
        )

    def parse_cell(cell):
        if cell.getAttribute("t") == "s":
            return shared_strings[int(get_text(cell, "v"))]
        return (
            float(get_text(cell, "v")) if get_text(cell, "v") else get_text(cell, "t")
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    sheet_path = targets[find_elements("workbook.xml", "sheet")[0].getAttribute("r:id")]
    rows = {}
    for cell in find_elements(sheet_path.removeprefix("/xl/"), "c"):
        column, row_number = re.fullmatch(
            r"(\D+)(\d+)", cell.getAttribute("r")
        ).groups()
        if parse_cell(cell) != "":
            cell_value = None if parse_cell(cell) == "n/a" else parse_cell(cell)
            rows.setdefault(int(row_number), {})[column] = cell_value
    return rows.pop(1, {}), rows


def read_sheet_rows(data_dir, aliases=None):
    """Yield the path, row number, raw fields and record (None if incomplete) of each workbook row."""
    for path, _, content in read_table(data_dir, "workbooks").itertuples(index=False):
        headers, rows = read_first_sheet(content)
        resolved_headers = {
            column: (aliases or {}).get(header, header)
            for column, header in headers.items()
        }
        for row_number, cells in rows.items():
            typed_cells = {
                header: _cast_cell(header, cells.get(column))
                for column, header in resolved_headers.items()
            }
            raw_fields = tuple(typed_cells.get(header) for header in HEADERS)
            record = ["" if field is None else str(field) for field in raw_fields]
            record[3], record[5] = int(raw_fields[3] or 0), raw_fields[5] or 0.0
            yield path, row_number, raw_fields, (
                None if None in typed_cells.values() else tuple(record)
            )


def _cast_cell(header, cell):
    if not isinstance(cell, float):
        return None if header in HEADERS[3:7] else cell
    if header == "InvoiceDate":
        return datetime(1899, 12, 30) + timedelta(seconds=round(cell * 86400))
    return cell if header in HEADERS[3:7] else str(cell).removesuffix(".0")
