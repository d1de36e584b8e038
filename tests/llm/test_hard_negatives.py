import math
import random

import numpy as np
from pyspark.sql import functions as F

from hourglass.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, score int, search int"


def literal(rows, every=10):
    """All pairs of anchors and rows, scored in whole numbers."""
    whole = {}
    for k, vector, label, *_ in rows:
        if None not in (k, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            whole[k] = label, [math.floor(256 * float(np.float32(x))) for x in vector]
    found = set()
    for anchor, (label, vector) in whole.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(vector, other)), k, kind) for k, (kind, other) in whole.items() if k != anchor)
        for score, positive, _ in [x for x in ranked if x[2] == label][:5]:
            fit = [x for x in ranked if x[2] != label and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            found |= {(anchor, positive, rank, k, -score, -s) for rank, (s, k, _) in enumerate(fit, 1)}
    return found


def made_up(seed, count, width=6):
    """Clusters of vectors, with copies, ties, short ones and rows that can't take part."""
    chosen = random.Random(seed)
    centres = [[chosen.gauss(0, 1) for _ in range(width)] for _ in range(5)]
    rows = [(k, [x + chosen.gauss(0, 0.3) for x in chosen.choice(centres)], chosen.randrange(4)) for k in range(count)]
    rows += [(count + k, rows[k % 7][1], chosen.randrange(4)) for k in range(60)]
    rows += [(-10, [0.0] * width, 1), (-11, [], 2), (-12, [1.0], 3), (-13, None, 1), (-20, [math.nan] * width, 1),
             (-30, [None] * width, 1), (-40, [math.inf] * width, 2), (-50, [1.0] * width, None), (None, [1.0] * width, 1)]
    return [(*row, "x", 1, None) for row in rows]


def test_equals_scoring_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "WINDOW_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 23)
    rows = made_up(1, 600)
    found = hard_negatives.mine(spark.createDataFrame(rows + rows[:9], SCHEMA), F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(map(tuple, found))) and set(map(tuple, found)) == literal(rows)


def test_bounds_hold_and_leave_out_far_windows():
    chosen = np.random.default_rng(2)
    directions, asked = chosen.normal(size=(5, 8)), chosen.normal(size=(40, 8)) * 100
    rows = directions[0] * 50 + chosen.normal(size=(30, 8))
    found, size = hard_negatives.angles(rows, directions), hard_negatives.lengths(rows)
    low, high = hard_negatives.score_bounds(hard_negatives.angles(asked, directions), hard_negatives.lengths(asked),
                                            found.min(0), found.max(0), size.min(), size.max())
    scores = asked @ rows.T
    assert (low <= scores.min(1)).all() and (high >= scores.max(1)).all()
    assert (high < np.median(scores)).mean() > 0.3


def test_empty_tables(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.col("id") % 10 == 0).collect() == []
