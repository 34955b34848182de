"""Rule-based quality filter: word and line counts, and distance from normal prose.

Besides plain counts, a document is compared with references of known languages by
the Jensen-Shannon divergence of two histograms: classes of characters, and common
words. Prose of any reference language lies close to one of them; symbol noise, shouted
text and word lists do not. All of it is built-in Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxledger.llm.text import split_words

# Frequent function words by language. Those of other languages are measured on the corpus.
COMMON_WORDS = {
    "en": "the of and to in a is that for it was on are as with be by this from at".split(),
    "de": "der die und das ist von den mit nicht ein zu auch sich dem im für auf eine als des".split(),
    "fr": "le la les de et des un une en du est que dans pour qui sur par au il ce".split(),
    "es": "de la que el en y los se del las un por con no una su para es al lo".split(),
}

# Character classes in patterns. Besides them there are spaces, and "other": mostly small letters.
CHARACTERS = {
    "digit": r"0-9",
    "symbol": r"#*$%&|<>",
    "point": r".,;:!?'\"()\-",
    "upper": r"\p{Lu}",
}
CLASSES = ("space", *CHARACTERS, "other")


@dataclass(frozen=True)
class QualityRules:
    """Limits of the filter. Divergences are in bits, from 0 (alike) to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # Histograms of shorter texts are too coarse to judge.
    min_judged_words: int = 80
    max_class_divergence: float = 0.06
    max_word_divergence: float = 0.55


@dataclass(frozen=True)
class LanguageReference:
    """Shares of character classes and of common words in one language."""

    classes: dict[str, float] = field(default_factory=dict)
    words: dict[str, float] = field(default_factory=dict)


def _histograms(df: DataFrame, text: str, common: set[str]) -> DataFrame:
    """Add ``__words``, ``__length``, the character classes and ``__found``, the ``common`` words in order.

    A common word counts as prose writes it: in small letters, capitalised or in capitals.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    written = {form for w in common for form in (w, w.capitalize(), w.upper())}
    df = df.withColumns({"__words": split_words(F.col(text)), "__length": F.length(body)})
    # One pass over the text finds the few characters of all patterns, which are then told apart.
    df = df.withColumn("__marks", F.regexp_replace(body, f"[^{''.join(CHARACTERS.values())}]+", ""))
    counts = {c: F.length("__marks") - F.length(F.regexp_replace("__marks", f"[{p}]+", "")) for c, p in CHARACTERS.items()}
    counts["space"] = F.col("__length") - F.length(F.array_join("__words", ""))
    df = df.withColumns({f"__{c}": n for c, n in counts.items()})
    found = F.sort_array(F.transform(F.filter("__words", lambda w: w.isin(sorted(written))), F.lower))
    return df.withColumns({"__other": F.col("__length") - sum(F.col(f"__{c}") for c in CLASSES[:-1]), "__found": found})


def _common_words() -> Column:
    """The distinct words of ``__found`` with their counts."""
    places = F.when(F.size("__found") > 0, F.sequence(F.lit(0), F.size("__found") - 1)).otherwise(F.array().cast("array<int>"))
    # Where a run of equal words starts in the sorted list.
    starts = F.filter(places, lambda i: ~F.get("__found", i).eqNullSafe(F.get("__found", i - 1)))
    stops = F.concat(F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))), F.array(F.size("__found")))
    runs = F.filter(F.arrays_zip(starts.alias("at"), stops.alias("stop")), lambda run: run["at"].isNotNull())
    return F.transform(runs, lambda run: F.struct(F.get("__found", run["at"]).alias("word"), (run["stop"] - run["at"]).alias("n")))


def measured_common_words(df: DataFrame, text: str = "text", lang: str = "lang", min_texts: int = 50, n_words: int = 20) -> dict[str, list[str]]:
    """The ``n_words`` words found in most texts, for each ``lang`` without a list of its own.

    Languages with fewer than ``min_texts`` texts are left out, as chance would pick their words.
    Words are runs of letters, and ties go to the smaller word.
    """
    others = df.where(~F.col(lang).isin(*COMMON_WORDS)).select(F.col(lang).alias("lang"), F.col(text).alias("text"))
    # The empty word stands in every text, so its count is the number of texts.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.filter(split_words(F.lower("text")), lambda w: w.rlike(r"^[\p{L}\p{M}]+$"))))
    counts = others.where("text is not null").select("lang", F.explode(words).alias("word")).groupBy("lang", "word").agg(F.count("*").alias("n"))
    most = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    ranked = counts.where(F.col("n") >= 2).withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= n_words + 1)
    found: dict[str, list[str]] = {}
    for name, word, n, _ in ranked.orderBy("lang", F.col("word") != "", "rank").collect():
        if word == "" and n >= min_texts:
            found[name] = []
        elif name in found:
            found[name].append(word)
    return {name: words for name, words in found.items() if words}


def language_references(df: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, LanguageReference]:
    """Measure the references on all rows of ``df``: one for each ``lang`` with common words, listed or measured.

    The result has one small entry per language. Languages without enough text are left out.
    """
    common = COMMON_WORDS | measured_common_words(df, text, lang)
    every = {w for words in common.values() for w in words}
    known = _histograms(df.where(F.col(lang).isin(*common)).select(F.col(text).alias("text"), F.col(lang).alias("lang")), "text", every)
    kinds = F.array(*[F.struct(F.lit(f"class:{c}").alias("word"), F.col(f"__{c}").alias("n")) for c in CLASSES])
    totals: dict[str, dict[str, int]] = {}
    for name, word, n in known.select("lang", F.explode(F.concat(kinds, _common_words())).alias("c")).groupBy("lang", "c.word").agg(F.sum("c.n")).collect():
        totals.setdefault(name, {})[word] = n
    references = {}
    for name, counts in sorted(totals.items()):
        classes = {c: counts[f"class:{c}"] for c in CLASSES}
        words = {w: counts[w] for w in common[name] if w in counts}
        if sum(classes.values()) and words:
            references[name] = LanguageReference(
                {c: n / sum(classes.values()) for c, n in classes.items()},
                {w: n / sum(words.values()) for w, n in words.items()},
            )
    return references


def _part(p: Column, q: Column) -> Column:
    """What one bin adds to twice the divergence, less its share ``q`` of the reference."""
    term = lambda a: F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return term(p) + term(q) - q


def _class_divergence(reference: LanguageReference) -> Column:
    share = lambda c: F.col(f"__{c}") / F.greatest("__length", F.lit(1))
    return (sum(_part(share(c), F.lit(float(q))) for c, q in reference.classes.items()) + 1) / 2


def _word_shares(references: list[LanguageReference]) -> Column:
    """Each common word's share of ``__found`` (``p``) and of every reference (``q``)."""
    row = lambda w: F.array(*[F.lit(float(r.words.get(w, 0.0))) for r in references])
    listed = sorted({w for r in references for w in r.words})
    known = F.create_map(*[x for w in listed for x in (F.lit(w), row(w))])
    return F.transform(
        _common_words(), lambda c: F.struct((c["n"] / F.size("__found")).alias("p"), F.coalesce(F.try_element_at(known, c["word"]), row("")).alias("q"))
    )


def _word_divergence(k: int) -> Column:
    """Distance of ``__shares`` from reference ``k``.

    Bins that the document lacks add half their share, so only its own words are summed. A
    document without any common word is as far as can be.
    """
    total = F.aggregate("__shares", F.lit(0.0), lambda a, s: a + _part(s["p"], F.get(s["q"], k)))
    return F.when(F.size("__found") == 0, 1.0).otherwise((total + 1) / 2)


def judge_quality(
    df: DataFrame,
    references: dict[str, LanguageReference],
    text: str = "text",
    rules: QualityRules = QualityRules(),
    into: str = "quality",
    lang: str | None = None,
) -> DataFrame:
    """Add the struct ``into`` with the counts, divergences and verdict of each text.

    ``base_failed`` marks texts with too few words or too many repeated ones. ``kept`` is
    false for them and for texts of at least ``min_judged_words`` words that are far from
    every reference. A null or empty text has no words and fails. Common words do not count
    against a text whose language, given in the column ``lang``, has no reference. Without
    references, the counts alone decide. Rows are judged one by one, so repeated rows get equal results; a
    column named ``into`` is replaced, all others stay.
    """
    columns = [c for c in df.columns if c != into]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    known = list(references.values())
    work = _histograms(df, text, {w for r in known for w in r.words}).withColumn("__lines", lines)
    if known:
        work = work.withColumn("__shares", _word_shares(known))
    n = F.size("__words")
    grams = F.transform(
        F.slice("__words", 1, F.greatest(n - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)).alias("h"), i.alias("i")),
    )
    work = work.withColumn("__grams", F.sort_array(grams))
    # Equal windows are neighbours in the sorted list.
    same = lambda g, j: F.coalesce(g["h"] == F.get("__grams", j)["h"], F.lit(False))
    twice = F.filter("__grams", lambda g, j: same(g, j - 1) | same(g, j + 1))
    repeated = F.array_distinct(F.flatten(F.transform(twice, lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2))))
    nearest = lambda distances: F.array_min(F.array(*distances)) if known else F.lit(0.0)
    work = work.withColumns(
        {
            "__n": n.cast("long"),
            "__repeat": F.size(repeated).cast("long"),
            "__by_class": nearest(map(_class_divergence, known)),
            "__by_word": nearest(map(_word_divergence, range(len(known)))),
        }
    )
    failed = (F.col("__n") < rules.min_words) | (100 * F.col("__repeat") > rules.max_repeat_percent * F.col("__n"))
    foreign = F.coalesce(~F.col(lang).isin(*references), F.lit(False)) if lang else F.lit(False)
    far = (F.col("__by_class") > rules.max_class_divergence) | (~foreign & (F.col("__by_word") > rules.max_word_divergence))
    verdict = F.struct(
        F.col("__n").alias("n_words"),
        (F.col("__length") - F.col("__space")).cast("long").alias("word_chars"),
        F.col("__symbol").cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.col("__repeat").alias("n_repeat_words"),
        F.col("__by_class").alias("class_divergence"),
        F.col("__by_word").alias("word_divergence"),
        failed.alias("base_failed"),
        (~failed & ~((F.col("__n") >= rules.min_judged_words) & far)).alias("kept"),
    )
    # A filter on the verdict must not be pushed below the arrays that it is made of: they would
    # be built anew for every word. Spark leaves filters above a column that is not deterministic.
    return work.select(*columns, F.when(F.monotonically_increasing_id() >= 0, verdict).alias(into))
