"""Test data generators. All patients, scores and files are synthetic."""

import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from carestrata.schema import FORM_FIELDS, LABS, LIFESTYLE, REQUIRED, SCALED
from tests.support import write_tables

START = datetime(2025, 1, 1, tzinfo=UTC)
WALK_IN_PATIENT_ID = "P0000000000"

FEATURE_NAMES = [
    *SCALED,
    *(
        f"{name}_{level}"
        for name in ("sex", "smoking_status", "alcohol_use")
        for level in sorted(FORM_FIELDS[name].levels)
    ),
    *(
        f"bmi_category_{level}"
        for level in ("normal", "obese", "overweight", "underweight")
    ),
    "physical_activity_level",
]

_EDGE_CASE_TEXTS = [
    "",
    "Low",
    "none ",
    "modéré",
    "it's",
    "back\\slash",
    "${spark.master}",
    "\U0001f600",
    "￮",
]
_RULE_THRESHOLDS = {
    "bmi": [18.5, 25.0, 30.0],
    "hba1c": [8.0],
    "fasting_glucose": [100.0],
    "systolic_bp": [130.0, 140.0],
    "cholesterol_ldl": [130.0],
    "cholesterol_hdl": [40.0],
    "creatinine": [1.5],
    "medication_adherence_pct": [70.0],
}


def patient_id(number: int) -> str:
    return f"P{number:010d}"


def random_form_inputs(rng: random.Random) -> dict:
    """Generate valid form inputs, often exactly on a field bound or rule threshold."""
    values = {}
    for name, field in FORM_FIELDS.items():
        if field.levels:
            values[name] = rng.choice(field.levels)
        elif field.sql_type == "int":
            values[name] = rng.randint(*field.bounds)
        elif rng.random() < 0.15:
            values[name] = float(
                rng.choice([*field.bounds, *_RULE_THRESHOLDS.get(name, [])])
            )
        else:
            values[name] = round(rng.triangular(*field.bounds, field.bounds[0]), 2)
    return values


def patients(count: int, seed: int = 1, dirt: float = 0.06) -> list[dict]:
    """Generate a cohort whose outcome depends on HbA1c and age, with missing values, outliers and invalid categories."""
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        row = random_form_inputs(rng)
        outcome = int(row["hba1c"] + row["age"] / 20 + rng.gauss(0, 1) > 11.5)
        for name, field in FORM_FIELDS.items():
            if rng.random() < dirt:
                dirty_values = [] if name in REQUIRED else [None]
                dirty_values += [math.nan, 999.0] if name in (*LABS, *LIFESTYLE) else []
                dirty_values += [rng.choice(_EDGE_CASE_TEXTS)] if field.levels else []
                row[name] = rng.choice(
                    dirty_values or [-1.0 if name == "bmi" else row[name]]
                )
        rows.append(
            {"patient_id": patient_id(row_id), **row, "high_risk_complication": outcome}
        )
    return rows


def _random_patient_id(rng: random.Random) -> str | None:
    return rng.choices(
        [WALK_IN_PATIENT_ID, None, "unknown", patient_id(rng.randrange(150))],
        [7, 1, 1, 12],
    )[0]


def _with_duplicates(rows: list, rng: random.Random) -> list:
    all_rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(all_rows)
    return all_rows


def assessments(count: int, seed: int = 2) -> list[dict]:
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        row = random_form_inputs(rng)
        for name in rng.sample(list(FORM_FIELDS), rng.choice([0, 0, 0, 0, 1, 3])):
            invalid_values = {
                "string": _EDGE_CASE_TEXTS,
                "int": [-1, 86],
                "double": [math.nan, math.inf, -math.inf, -0.01, 400.01],
            }
            row[name] = rng.choice([None, *invalid_values[FORM_FIELDS[name].sql_type]])
        submitted_at = START + timedelta(
            hours=12 * rng.randrange(8), seconds=-rng.randrange(2)
        )
        rows.append(
            {
                "assessment_id": row_id,
                "patient_id": _random_patient_id(rng),
                "submitted_at": submitted_at,
                **row,
            }
        )
    return _with_duplicates(rows, rng)


def risk_scores(count: int, seed: int = 3) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for row_id in range(count):
        model = rng.choice(
            [
                "fine",
                "fine",
                "Fine",
                "coarse",
                "constant",
                "silent",
                "only 0",
                "only 1",
                "é|'x",
            ]
        )
        label = (
            int(model[-1])
            if model.startswith("only")
            else rng.choice([0, 0, 0, 1, 1, None, 2])
        )
        raw_score = min(max(rng.gauss(0.6 if label else 0.35, 0.25), 0.0), 1.0)
        probability = {
            "coarse": round(round(raw_score * 20) / 20, 2),
            "constant": 0.45,
            "silent": None,
        }.get(model, raw_score)
        if rng.random() < 0.08:
            probability = rng.choice([None, math.nan, -1.0, 45.0, math.inf])
        prediction = (
            rng.choice([None, 7]) if rng.random() < 0.05 else int(raw_score > 0.5)
        )
        rows.append(
            (
                row_id,
                model,
                _random_patient_id(rng),
                START + timedelta(days=rng.randrange(3)),
                label,
                prediction,
                probability,
            )
        )
    return _with_duplicates(rows, rng)


def severity_logits(count: int, seed: int = 4) -> list[tuple]:
    rng, rows = random.Random(seed), []
    edge_cases = [
        None,
        [],
        [1.0],
        [0.0] * 4,
        [0.0] * 5,
        [1.0, 3.0, 3.0, 2.0],
        [900.0, 901.0, -900.0, 899.0],
    ]
    edge_cases += [
        [0.0, 1.0, invalid_value, 2.0]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    for row_id in range(count):
        model = rng.choice(["wide", "Wide", "two classes"])
        grade = rng.choice(
            [0, 1] if model == "two classes" else [0, 1, 2, 3, None, -1, 4]
        )
        logits = [
            rng.gauss(2 * (c == grade) - 9 * (model == "two classes" and c > 1), 1)
            for c in range(4)
        ]
        logits = rng.choice(edge_cases) if rng.random() < 0.2 else logits
        rows.append(
            (
                row_id,
                model,
                _random_patient_id(rng),
                START + timedelta(days=rng.randrange(3)),
                grade,
                logits,
            )
        )
    return _with_duplicates(rows, rng)


def training_batches(count: int, seed: int = 5) -> list[tuple]:
    rng = random.Random(seed)
    rows = [
        (
            row_id,
            rng.randrange(3),
            rng.choice(["scratch", "Scratch"]),
            rng.randint(1, 12),
            rng.choice([None, None, None, "head_only", "fine_tuning"]),
            rng.choice(["train", "train", "val", "test"]),
            rng.choice([32, 32, 7, 0, -1]),
            (
                rng.choice([None, math.nan, math.inf])
                if rng.random() < 0.2
                else rng.random()
            ),
            rng.choice([None, 0, 3, 5, 7]),
        )
        for row_id in range(count)
    ]
    return _with_duplicates(rows, rng)


def random_tree_nodes(
    rng: random.Random, tree: int, features: list[int], depth: int, node: int = 0
) -> list[dict]:
    """Generate the nodes of a random decision tree in preorder."""
    if depth == 0 or (node and rng.random() < 0.2):
        return [
            {
                "tree": tree,
                "node": node,
                "leaf": rng.gauss(0, 0.5),
                "cover": rng.randint(1, 50),
            }
        ]
    left, right = (
        random_tree_nodes(rng, tree, features, depth - 1, 2 * node + child_offset)
        for child_offset in (1, 2)
    )
    split = {
        "feature": rng.choice(features),
        "threshold": rng.choice([0.0, 1.0, rng.gauss(0, 1)]),
    }
    return [
        {
            "tree": tree,
            "node": node,
            **split,
            "cover": left[0]["cover"] + right[0]["cover"],
        },
        *left,
        *right,
    ]


def make_release(release_id: int, with_trees: bool = True) -> dict:
    """Build a random model release. Segment 3 duplicates segment 0's centroid; segment 4 is too distant to be assigned."""
    rng = random.Random(release_id)
    n_features = len(FEATURE_NAMES)
    bounds = [
        (
            FORM_FIELDS[name].bounds
            if name in FORM_FIELDS
            else (0, 100 if "adherence" in name else 3)
        )
        for name in SCALED
    ]
    n_unscaled = n_features - len(SCALED)
    centers = [low + (high - low) / math.pi for low, high in bounds] + [
        0.0
    ] * n_unscaled
    centroids = [[rng.gauss(0, 0.4) for _ in range(n_features)] for _ in range(3)]
    labels = [
        "High-Risk Low-Adherence",
        None,
        "Moderate-Risk Metabolic",
        "copy",
        "Moderate-Risk Metabolic",
    ]
    segments = [
        {"cluster_id": i, "label": label, "centroid": centroid}
        for i, (label, centroid) in enumerate(
            zip(labels, [*centroids, centroids[0], [-1e4] * n_features])
        )
    ]
    trees = [
        node
        for tree, depth in enumerate([3, 5, 0, 1])
        for node in random_tree_nodes(rng, tree, [0, 2, 5, 20, 32], depth)
    ]
    return {
        "release_id": release_id,
        "feature_names": FEATURE_NAMES,
        "fills": [center + 0.25 for center in centers],
        "centers": centers,
        "spreads": [(high - low) / 3.7 for low, high in bounds] + [1.0] * n_unscaled,
        "intercept": -0.4,
        "coefficients": [rng.gauss(0, 0.3) for _ in SCALED]
        + [rng.choice([-0.6, 0.6]) for _ in range(n_unscaled)],
        "segments": segments[::-1],
        "trees": trees[::-1] if with_trees else None,
        "importances": (
            [rng.choice([0.0, 0.05]) for _ in range(n_features)] if with_trees else None
        ),
    }


def make_small_release(release_id: int, **overrides) -> dict:
    """Build a release small enough to verify by hand, with features HbA1c - 8, (age - 50) / 10 and the CKD flag."""
    return {
        "release_id": release_id,
        "feature_names": ["hba1c", "age", "ckd_flag"],
        "fills": [8.0, 50.0, 0.0],
        "centers": [8.0, 50.0, 0.0],
        "spreads": [1.0, 10.0, 1.0],
        "intercept": 0.0,
        "coefficients": [1.0, 0.0, 0.0],
        "segments": [
            {"cluster_id": 0, "label": "Younger", "centroid": [0.0, -1.0, 0.0]},
            {"cluster_id": 1, "label": None, "centroid": [0.0, 1.0, 0.0]},
        ],
        "trees": None,
        "importances": None,
    } | overrides


def baseline_form_inputs(**overrides) -> dict:
    """Return form inputs that trigger no care rules by default."""
    values = (
        50,
        "F",
        25.0,
        "never",
        "none",
        5.0,
        0,
        0,
        0,
        0,
        6.5,
        100.0,
        120.0,
        80.0,
        100.0,
        50.0,
        1.0,
        "low",
        5.0,
        80.0,
        0.5,
    )
    return dict(zip(FORM_FIELDS, values, strict=True)) | overrides


def write_edge_case_tables(data_dir: Path) -> str:
    return write_tables(
        data_dir,
        files=3,
        patients=patients(240),
        assessments=assessments(300),
        risk_scores=risk_scores(900),
        severity_logits=severity_logits(400),
        training_batches=training_batches(400),
        model_releases=[
            make_release(9),
            make_release(2, with_trees=False),
            make_release(5),
        ],
    )
