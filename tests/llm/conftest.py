import pytest

WORDS = ("the of and river stone bright table garden quick letter über naïve 東京 window seven "
         "market silver answer yellow mountain").split()


def prose(seed: int, n: int) -> str:
    """Invented text of ``n`` words that hardly repeats itself."""
    return " ".join(f"{WORDS[(seed * 7 + i * i) % len(WORDS)]}{(seed * 131 + i * 17) % 997}"
                    for i in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int | None, str | None]]:
    """Rows with copies, near copies, shared passages, repeats, nulls and very long texts."""
    a, b, shared = prose(1, 200), prose(2, 300), prose(3, 70)
    return [(5, a), (3, a), (9, a.replace("river", "lake", 1)), (4, f"{b}\n\n{shared}"),
            (2, f"{shared}\t{prose(4, 90)}"), (7, f"{prose(5, 60)} {shared}  {shared}"),
            (8, None), (10, ""), (11, " \n\t "), (12, "one two"), (3, a), (None, a), (None, None),
            (13, prose(6, 20) + " joined\x1cwords"), (14, "x" * 5000), (15, "x" * 4000 + "y"),
            (16, "lol " * 3000), (6, "lol " * 2000), (17, prose(7, 20000)),
            (18, prose(7, 20000)[40000:90000])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns that share names with those that operators add."""
    return spark.createDataFrame([(i, t, "en", None, "block") for i, t in texts],
                                 "doc_id long, text string, bucket string, kept string, size string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
