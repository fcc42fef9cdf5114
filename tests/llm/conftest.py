import os

import pytest
from pyspark.sql import Row

from tests.conftest import spark as spark

# Texts made up for the tests: copies, near copies, odd characters, empty and null ones.
STORY = " ".join(f"word{k * k % 97} and{k % 13}" for k in range(120))
TEXTS = [
    (1, STORY), (2, STORY.replace(" ", "  \n")), (3, STORY + " a new end"), (4, None), (5, ""), (6, " \t\n "),
    (7, "Ünïcödé  täxt　mit  Lücken 漢字漢字 😀 don't <|endoftext|> stop"), (8, "one two"), (9, "one two"),
    (10, "x" * 700), (11, "!!! 123 ???"), (12, "prefix " + STORY[:900] + " suffix"), (13, "\r\n\x0b\x1c\x85 end "),
    (-3, "Le chat est sur la table et la maison est grande"), (14, "ab" * 300 + STORY[50:600]),
]


@pytest.fixture(scope="session")
def docs(spark):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [Row(doc_id=i, text=t, lang="en" if i % 2 else None, source="s", n_chars=i, row=1, found="x",
                content="c", name="n") for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, "
                                 "row int, found string, content string, name string").repartition(3)


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
