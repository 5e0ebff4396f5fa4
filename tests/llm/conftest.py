from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

# Python workers import the package too; they inherit this when the session starts.
os.environ["PYTHONPATH"] = os.pathsep.join([str(Path(__file__).resolve().parents[2]), os.environ.get("PYTHONPATH", "")])

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "si", "to") for b in ("ban", "kel", "lim", "mor", "nus", "rat", "sil", "tox")]


def prose(seed: int, words: int) -> str:
    """Made-up text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if pick.random() < 0.1 else "") for _ in range(words))


@pytest.fixture(scope="session")
def odd_documents() -> list[tuple]:
    """Made-up rows: copies, edited copies, shared passages, nulls, repeated rows and ids, empty and long texts."""
    base, passage = prose(1, 300), prose(2, 60)
    edited = base.split(" ")
    edited[40] = "changed"
    rows = [(1, base), (2, base.replace(" ", "  ", 5)), (3, " ".join(edited)), (4, " ".join(edited[:150] + ["x"] * 120 + edited[150:]))]
    rows += [(10 + k, f"{prose(100 + k, 40 + k)} {passage} {prose(200 + k, 50)}") for k in range(8)]
    rows += [(30, None), (31, ""), (32, "  \n\t"), (33, "one"), (34, "one"), (35, "Two words"), (None, "no id " + passage)]
    rows += [(40, "twice " + prose(5, 80))] * 2 + [(40, "same id, other text"), (41, prose(6, 20_000)), (42, "é ß 漢字 ñ " * 60)]
    rows += [(43, "It " * 400), (44, "It " * 300)]
    return rows


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    """The rows with extra columns whose names clash with columns that operators use inside."""
    rows = [(*r, "x", k) for k, r in enumerate(odd_documents)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, row int").repartition(3, "row").cache()


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, digest string, row int")
