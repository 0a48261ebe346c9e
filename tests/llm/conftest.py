import pytest

WORDS = ("the of and river stone market garden window letter morning evening paper harbour silver winter summer "
         "bridge candle forest mountain village teacher doctor painter story question answer number").split()


def sentence(seed: int, n: int) -> str:
    """Made-up text: n words drawn from a short list, the same for the same seed."""
    out, x = [], seed * 7919 + 13
    for _ in range(n):
        x = (x * 1103515245 + 12345) % (1 << 31)
        out.append(WORDS[(x >> 8) % len(WORDS)])
    return " ".join(out)


@pytest.fixture(scope="session")
def docs(spark):
    """Texts made up for the tests, with copies, odd white space, nulls, and columns whose names operators also use."""
    base = sentence(1, 80)
    near = base.replace("river", "brook", 1)
    texts = [base, base, "  " + base.upper(), near, None, "", " \t\n", "one two three", "One  two three", "ünïcode wörds \x00 hère",
             "x" * 70_000, "same line\n" * 40, *(f"Shared  Line\n{sentence(100 + i, 30)}\nshared line " for i in range(12)),
             sentence(7, 20_000)]
    rows = [(i, t, ["en", None, "fr"][i % 3], [None, "a", "b", "b", "b"][i % 5], 1, "kept", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_lines int, component string, score double")
