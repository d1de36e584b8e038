"""Small tables for the text operators' tests. All texts are made up for the tests."""

import random

#: Columns that documents may also have; some clash with names that the operators use themselves.
EXTRA = {"digest": "x", "fp": 1, "part": 2, "group": 3, "row": 4, "ids": 5, "text_key": 6, "component": None}


def table(spark, texts, first_id=1):
    """Documents from a list of texts, or of pairs of an id and a text."""
    pairs = [x if isinstance(x, tuple) else (k, x) for k, x in enumerate(texts, first_id)]
    rows = [(i, text, None, "web", len(text or ""), *EXTRA.values()) for i, text in pairs]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, digest string, "
                                       "fp int, part int, group int, row int, ids int, text_key int, component string")


def prose(seed, words, vocabulary=4000):
    chosen = random.Random(seed)
    return " ".join(f"w{chosen.randrange(vocabulary)}" for _ in range(words))


#: Null, empty and blank texts, other white space, accents, and signs that look like special tokens.
ODD = [None, "", " \n\t ", "a", "A", "É é", "é x y", "<|endoftext|> </s>", "tab\tline\r\n\x0b\x0c end ", "日本語 😀 text", "x" * 3000]


def by_id(frame):
    return {row.doc_id: row for row in frame.collect()}
