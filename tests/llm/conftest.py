import os
import random
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if ROOT not in os.environ.get("PYTHONPATH", ""):
    os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")
sys.path.insert(0, ROOT)

SCHEMA = "doc_id long, text string, lang string, lost string, component long, cut_id long"


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: prose, copies, near copies, shared lines, odd and empty ones."""
    rng = random.Random(5)
    words = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "sa") for b in ("tan", "vel", "dor", "x", "ü", "p")]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(60, 200))) for _ in range(12)]
    near = prose[0].split()
    near[5] = "changed"
    shared = "A line that Many documents share word for word, again and again."
    return [
        *prose,
        prose[1],
        " ".join(near),
        prose[2] + "\n" + shared,
        "  " + shared.upper() + " \n" + prose[3][:300] + "\n" + shared,
        shared,
        None,
        "",
        " \n\t ",
        "two words",
        "two words",
        "x" * 5000,
        "\n".join(["same line here"] * 30),
    ]


@pytest.fixture(scope="session")
def docs(spark):
    """Texts with extra columns whose names the operators use themselves; one row has no id and one is repeated."""
    rows = [(k + 1, t, "en", "kept as it is", k, None) for k, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[0], (None, rows[1][1], None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
