"""Made-up documents for the corpus tests, odd ones included."""

import random

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, kept string, copies int"


def documents(spark, texts, source=lambda i: "ab"[i % 2], lang=lambda i: None):
    """One row per text, with extra columns whose names the operators use themselves."""
    rows = [(i, t, lang(i), source(i), len(t or ""), "x", "y", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


def odd_texts(seed=1, n=150):
    """Random texts over few words that copy parts of each other, with empty, missing, blank and repeated ones."""
    draw = random.Random(seed)
    texts = [None, "", " \n\t ", "one", "same same", "same same", "été \x1c   <|im_end|>"]
    for _ in range(n):
        words = [draw.choice("ab ba cd x y".split()) for _ in range(draw.choice([3, 13, 14, 40, 90]))]
        other = (draw.choice(texts) or "").split()
        start = draw.randrange(len(other) + 1)
        words[3:3] = other[start : start + draw.choice([12, 13, 14, 30])]
        texts.append(" ".join(words))
    return texts
