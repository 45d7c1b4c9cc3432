"""Language identification on invented languages that differ in their letters' order."""

from __future__ import annotations

import random

from ordertrail.llm.language import identify_language, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ein", "ung", "erk", "ach"]}


def text(lang: str, seed: int, n: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, lang, 0.5) for i, t, lang in rows], "doc_id long, text string, lang string, score double")


def test_held_out_texts(spark):
    learned = [(i, text(lang, i, 60), lang) for i in range(120) for lang in SYLLABLES]
    model = learn_languages(frame(spark, [*learned, (None, None, "aa"), (7, "x", None), (8, "12", "cc")]))
    assert sorted(model) == ["aa", "bb"]
    tested = [(i, text(lang, i, 5 + i), lang) for i in range(1000, 1040) for lang in SYLLABLES]
    tested += [(1, None, "und"), (2, "", "und"), (3, "12 ...", "und"), (4, text("bb", 1, 40000), "bb")]
    got = identify_language(frame(spark, tested), model).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= len(tested) - 1
    assert all(0 <= r.score <= 1 and r.rejected for r in got if r.lang == "und")


def test_nothing_learned(spark):
    assert learn_languages(frame(spark, [])) == {}
    assert [r.lang_pred for r in identify_language(frame(spark, [(1, "abc", None)]), {}).collect()] == ["und"]
    assert identify_language(frame(spark, []), {}).count() == 0
