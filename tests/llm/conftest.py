import random
import string

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size int, block string, part int, keep string, hull int"


@pytest.fixture(scope="session")
def odd_texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, shared lines and passages, odd white space, nulls, empty and long texts."""
    rng = random.Random(5)

    def words(count: int) -> str:
        return " ".join("".join(rng.choices(string.ascii_lowercase[:12], k=rng.randint(1, 9))) for _ in range(count))

    passage, line = words(120), "A line that many documents share, word for word"
    near = words(200).split(" ")
    texts: list[str | None] = [None, "", " \n\t ", "x", "été GROß\r\n", "word " * 3000, words(30_000), passage, passage]
    texts += [words(40) + " " + passage + "\n" + line + "\n  " + line.upper() + " \n" + words(9) for _ in range(6)]
    texts += [" ".join([*near[:i], "changed", *near[i + 1 :]]) for i in range(0, 200, 25)]
    texts += ["don't <|endoftext|> we'll  ½ x_y ~ “q” \x1c a", "a\x0bb\x0cc", *(words(rng.randint(1, 300)) for _ in range(20))]
    return {3 * i - 20: text for i, text in enumerate(texts)}


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The texts as a table, with nulls in other columns and extra columns under names that operators use."""
    rows = [
        (i, text, None if i % 5 == 0 else "en" if i % 2 else "fr", None if i % 7 == 0 else f"s{i % 3}", len(text or ""), i, "b", None, "k", 1)
        for i, text in odd_texts.items()
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
