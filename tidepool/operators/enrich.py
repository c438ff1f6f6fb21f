"""Text enrichment from lookup tables: language, translation, sentiment, entities.

Every result depends on the text alone, so each step works on the *distinct*
texts: their tokens are exploded, joined to the lookup table (Spark broadcasts it
only while its size in bytes is below the session's threshold), summed back per text, and joined back to the rows.  A text
that occurs millions of times is scored once, and the join back lets AQE
split a hot text's rows over several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import language_tokens, whitespace_tokens, word_tokens
from tidepool.operators.transforms import evaluate_once

# Weight of a token that makes up a whole language and occurs in no other.
WEIGHT_SCALE = 10**12

# Columns identifying a distinct text by two independent hashes of it, so
# that token rows carry 12 bytes instead of the whole text.
TEXT_KEYS = ["_h1", "_h2"]


def text_table(df: DataFrame, text: str) -> DataFrame:
    """The distinct non-null values of ``text`` as ``_text``, with hash keys ``_h1``, ``_h2``."""
    texts = df.select(F.col(text).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    return texts.select("_text", F.xxhash64("_text").alias("_h1"), F.hash("_text").alias("_h2"))


def attach(df: DataFrame, text: str, per_text: DataFrame) -> DataFrame:
    """Join per-text results back to the rows (rows with NULL text get NULLs)."""
    joined = df.join(per_text, df[text].eqNullSafe(per_text["_text"]), "left")
    return joined.drop("_text", *TEXT_KEYS)


@dataclass
class LanguageProfiles:
    """Token weights per language: ``(lang, token, weight)``, one row per pair."""

    table: DataFrame

    @classmethod
    def from_table(cls, profiles: DataFrame) -> "LanguageProfiles":
        clean = profiles.where(F.col("lang").isNotNull() & F.col("token").isNotNull() & F.col("weight").isNotNull())
        return cls(clean.groupBy("lang", "token").agg(F.max("weight").cast("bigint").alias("weight")))


def detect_languages(
    table: DataFrame, profiles: LanguageProfiles, source: str = "_text", keys: list[str] | None = None
) -> DataFrame:
    """Add ``SourceLanguageCode`` and ``score`` to a table with unique ``keys``.

    score(lang) sums the profile weight of every token of ``source`` (repeats
    count).  The highest score wins, ties go to the alphabetically first
    code, and a text where every score is 0 (or with no tokens) is ``und``
    with score 0.  Token rows carry only the keys; per-key winners are joined
    back to ``table``.
    """
    keys = keys or TEXT_KEYS
    tokens = table.select(*keys, F.explode(language_tokens(F.col(source))).alias("token"))
    hits = tokens.join(profiles.table, "token")
    sums = hits.groupBy(*keys, "lang").agg(F.sum("weight").alias("_s"))
    best = sums.groupBy(*keys).agg(
        F.min_by("lang", F.struct((-F.col("_s")).alias("neg"), F.col("lang"))).alias("_code"),
        F.max("_s").alias("_best"),
    )
    out = table.join(best, keys, "left")
    scored = F.coalesce(F.col("_best"), F.lit(0)) > 0
    return out.withColumns(
        {
            "SourceLanguageCode": F.when(scored, F.col("_code")).otherwise(F.lit("und")),
            "score": F.when(scored, F.col("_best")).otherwise(F.lit(0)).cast("bigint"),
        }
    ).drop("_code", "_best")


def detect_language(df: DataFrame, text: str, profiles: LanguageProfiles, key: str | None = None) -> DataFrame:
    """Add ``SourceLanguageCode`` and ``score`` to every row.

    With a unique row ``key`` (e.g. a document id) rows are scored directly;
    otherwise each distinct text is scored once and joined back.
    """
    if key:
        return detect_languages(df, profiles, text, [key])
    return attach(df, text, detect_languages(text_table(df, text), profiles))


@dataclass
class Translator:
    """Translation memory ``(lang, text, translation)`` and glossary ``(lang, token, translation)``."""

    memory: DataFrame
    glossary: DataFrame

    @classmethod
    def from_tables(cls, memory: DataFrame, glossary: DataFrame) -> "Translator":
        mem = memory.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).groupBy("lang", "text").agg(
            F.min("translation").alias("translation")
        )
        glo = glossary.where(F.col("lang").isNotNull() & F.col("token").isNotNull()).groupBy("lang", "token").agg(
            F.min("translation").alias("translation")
        )
        return cls(mem, glo)


def translate_texts(
    table: DataFrame,
    translator: Translator,
    source: str = "SourceLanguageCode",
    text: str = "_text",
    keys: list[str] | None = None,
    target: str = "en",
) -> DataFrame:
    """Add ``TargetLanguageCode`` and ``TranslatedText`` to a table with unique ``keys``.

    Text in the target language (or ``und``) passes through; otherwise a
    whole-text hit in the translation memory wins; otherwise each white-space
    token is replaced by its glossary translation (looked up in lower case)
    when there is one, and the tokens are joined by single spaces.
    """
    keys = keys or TEXT_KEYS
    mem = translator.memory.withColumnsRenamed({"lang": "_mlang", "text": "_mtext", "translation": "_mem"})
    looked = table.join(mem, (F.col(source) == F.col("_mlang")) & (F.col(text) == F.col("_mtext")), "left").drop(
        "_mlang", "_mtext"
    )
    needs_glossary = ~F.col(source).isin(target, "und") & F.col("_mem").isNull()
    tokens = looked.where(needs_glossary).select(
        *keys, F.col(source).alias("_glang"), F.posexplode(whitespace_tokens(F.col(text))).alias("_pos", "_tok")
    )
    glo = translator.glossary.withColumnsRenamed({"lang": "_glang", "token": "_key", "translation": "_tr"})
    swapped = tokens.withColumn("_key", F.lower("_tok")).join(glo, ["_glang", "_key"], "left")
    words = F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_tr", "_tok").alias("w"))))
    rebuilt = swapped.groupBy(*keys).agg(F.array_join(F.transform(words, lambda x: x["w"]), " ").alias("_glossed"))
    out = looked.join(rebuilt, keys, "left")
    translated = (
        F.when(F.col(source).isin(target, "und") | F.col(source).isNull(), F.col(text))
        .otherwise(F.coalesce(F.col("_mem"), F.col("_glossed"), F.lit("")))
    )
    return out.withColumns({"TargetLanguageCode": F.lit(target), "TranslatedText": translated}).drop("_mem", "_glossed")


def translate(df: DataFrame, text: str, source: str, translator: Translator, target: str = "en") -> DataFrame:
    """Add ``TargetLanguageCode`` and ``TranslatedText`` to rows holding ``text`` and ``source``.

    Translation depends on the pair (text, source language); it is computed
    once per distinct pair and joined back.
    """
    pairs = (
        df.select(F.col(text).alias("_text"), F.col(source).alias("_src"))
        .where(F.col("_text").isNotNull())
        .distinct()
        .withColumns({"_h1": F.xxhash64("_text", "_src"), "_h2": F.hash("_text", "_src")})
    )
    per_pair = translate_texts(pairs, translator, "_src", "_text", TEXT_KEYS, target)
    joined = df.join(
        per_pair, df[text].eqNullSafe(per_pair["_text"]) & df[source].eqNullSafe(per_pair["_src"]), "left"
    )
    return joined.drop("_text", "_src", *TEXT_KEYS)


def lexicon_table(lexicon: DataFrame) -> DataFrame:
    """``(token, polarity)`` with one row per token."""
    clean = lexicon.where(F.col("token").isNotNull() & F.col("polarity").isNotNull())
    return clean.groupBy("token").agg(F.max("polarity").alias("polarity"))


def sentiment_columns(p: Column, n: Column, t: Column) -> dict[str, Column]:
    """Label and four shares from positive, negative and total token counts."""
    m = F.least(p, n)
    label = (
        F.when((p > 0) & (n == 0), F.lit("POSITIVE"))
        .when((n > 0) & (p == 0), F.lit("NEGATIVE"))
        .when((p > 0) & (n > 0), F.lit("MIXED"))
        .otherwise(F.lit("NEUTRAL"))
    )
    tt = t.cast("double")

    def share(x: Column, empty: float) -> Column:
        return F.when(t == 0, F.lit(empty)).otherwise(x.cast("double") / tt)

    return {
        "Sentiment": label,
        "Positive": share(p - m, 0.0),
        "Negative": share(n - m, 0.0),
        "Neutral": share(t - p - n, 1.0),
        "Mixed": share(m * 2, 0.0),
    }


def score_texts(table: DataFrame, lexicon: DataFrame, source: str = "_text", keys: list[str] | None = None) -> DataFrame:
    """Add ``Sentiment`` and its four shares, scoring the ``source`` column.

    p and n count tokens of polarity +1 and -1; m = min(p, n).  The shares
    are (p-m)/t, (n-m)/t, (t-p-n)/t and 2m/t over t tokens; an empty text is
    NEUTRAL with Neutral 1.
    """
    keys = keys or TEXT_KEYS
    tokens = table.select(*keys, F.explode(word_tokens(F.col(source))).alias("token"))
    tagged = tokens.join(lexicon, "token")
    counts = tagged.groupBy(*keys).agg(
        F.count_if(F.col("polarity") == 1).alias("_p"),
        F.count_if(F.col("polarity") == -1).alias("_n"),
    )
    out = table.join(counts, keys, "left").withColumn("_t", F.size(word_tokens(F.col(source))))
    cols = sentiment_columns(F.coalesce(F.col("_p"), F.lit(0)), F.coalesce(F.col("_n"), F.lit(0)), F.col("_t"))
    return out.withColumns(cols).drop("_p", "_n", "_t")


def score_sentiment(df: DataFrame, text: str, lexicon: DataFrame) -> DataFrame:
    """Add ``Sentiment`` and its four shares (see ``score_texts``) to every row."""
    return attach(df, text, score_texts(text_table(df, text), lexicon))


@dataclass
class Gazetteer:
    """Entity phrases ``(phrase, type)``, one row per phrase, and the longest phrase's word count."""

    table: DataFrame
    max_words: int

    @classmethod
    def from_table(cls, gazetteer: DataFrame) -> "Gazetteer":
        clean = (
            gazetteer.where(F.col("phrase").isNotNull() & (F.col("phrase") != "") & F.col("type").isNotNull())
            .groupBy("phrase")
            .agg(F.min("type").alias("type"))
        )
        longest = clean.agg(F.max(F.size(F.split("phrase", " "))).alias("m")).first()["m"] or 0
        return cls(clean, int(longest))


ENTITY_TYPE = "array<struct<text:string,type:string>>"


def _ngrams(tokens: Column, n: int) -> Column:
    """``struct(pos, n, phrase)`` for every run of ``n`` consecutive tokens."""
    return F.when(
        F.size(tokens) >= n,
        F.transform(
            F.sequence(F.lit(0), F.size(tokens) - n),
            lambda i: F.struct(
                i.alias("pos"), F.lit(n).alias("n"), F.array_join(F.slice(tokens, i + 1, n), " ").alias("phrase")
            ),
        ),
    ).otherwise(F.array().cast(f"array<struct<pos:int,n:int,phrase:string>>"))


def _longest_left_to_right(candidates: Column) -> Column:
    """Greedy resolution: scanning left to right, take the longest match and skip past it."""
    start = F.struct(F.lit(0).alias("free"), F.array().cast(ENTITY_TYPE).alias("out"))

    def step(acc: Column, c: Column) -> Column:
        taken = F.struct(
            (c["pos"] - c["neg_n"]).alias("free"),
            F.array_append(acc["out"], F.struct(c["phrase"].alias("text"), c["type"].alias("type"))).alias("out"),
        )
        return F.when(c["pos"] >= acc["free"], taken).otherwise(acc)

    return F.aggregate(candidates, start, step, lambda acc: acc["out"])


def tag_texts(
    table: DataFrame, gazetteer: Gazetteer, source: str = "_text", keys: list[str] | None = None
) -> DataFrame:
    """Add ``Entities``: gazetteer phrases found in ``source``, repeats kept, in order.

    Tokens are maximal runs of non-white-space characters.  Every run of 1 to
    ``max_words`` consecutive tokens, joined by single spaces, is looked up in
    the gazetteer with a hash join (broadcast when the gazetteer is within a
    checked size).  Per text, the candidates are sorted by position and
    length, and a left-to-right scan keeps the longest phrase at each
    position and resumes after it.
    """
    keys = keys or TEXT_KEYS
    empty = F.array().cast(ENTITY_TYPE)
    if gazetteer.max_words == 0:
        return table.withColumn("Entities", empty)
    # The token array is computed once per text; the n-gram lambdas read it
    # many times and must not re-run the tokenizer.
    tokenized = evaluate_once(table.select(*keys, F.col(source).alias("_src")), "_toks", whitespace_tokens(F.col("_src")))
    tokens = F.col("_toks")
    grams = F.concat(*[_ngrams(tokens, n) for n in range(1, gazetteer.max_words + 1)])
    found = (
        tokenized.select(*keys, F.explode(grams).alias("g"))
        .select(*keys, "g.pos", "g.n", "g.phrase")
        .join(gazetteer.table, "phrase")
    )
    per_text = found.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("pos", (-F.col("n")).alias("neg_n"), "phrase", "type"))).alias("_cands")
    )
    resolved = per_text.select(*keys, _longest_left_to_right(F.col("_cands")).alias("_ents"))
    out = table.join(resolved, keys, "left")
    return out.withColumn("Entities", F.coalesce(F.col("_ents"), empty)).drop("_ents")


def extract_entities(df: DataFrame, text: str, gazetteer: Gazetteer) -> DataFrame:
    """Add ``Entities`` to every row: the matched phrases with their types, repeats kept."""
    return attach(df, text, tag_texts(text_table(df, text), gazetteer))


@dataclass
class EnrichmentResources:
    profiles: LanguageProfiles
    translator: Translator
    lexicon: DataFrame
    gazetteer: Gazetteer | None

    @classmethod
    def from_dir(cls, spark: SparkSession, sf_dir: str, entities: bool = True) -> "EnrichmentResources":
        """The lookup tables under ``sf_dir``; the gazetteer is read only when ``entities``."""

        def t(name: str) -> DataFrame:
            return spark.read.parquet(f"{sf_dir}/{name}.parquet")

        return cls(
            LanguageProfiles.from_table(t("lang_profiles")),
            Translator.from_tables(t("trans_memory"), t("glossary")),
            lexicon_table(t("lexicon")),
            Gazetteer.from_table(t("gazetteer")) if entities else None,
        )


STEPS = ("language", "translation", "sentiment", "entities")


def enrich_texts(texts: DataFrame, resources: EnrichmentResources, steps=STEPS) -> DataFrame:
    """Run enrichment steps on a table of distinct texts (``_text`` with hash keys).

    Sentiment and entities read the **translated** text.  Each step joins its
    per-text results back to the text table; the table is checkpointed to the
    shared checkpoint folder between steps, which cuts the lineage (a lost
    executor recomputes one step, not the chain) and keeps later steps from
    re-deriving earlier ones.
    """
    out = texts.checkpoint()
    needs_translation = any(s in steps for s in ("translation", "sentiment", "entities"))
    if "language" in steps or needs_translation:
        out = detect_languages(out, resources.profiles).checkpoint()
    if needs_translation:
        out = translate_texts(out, resources.translator).checkpoint()
    if "sentiment" in steps:
        out = score_texts(out, resources.lexicon, source="TranslatedText")
        if "entities" in steps:
            out = out.checkpoint()
    if "entities" in steps:
        out = tag_texts(out, resources.gazetteer, source="TranslatedText")
    return out


def enrich(df: DataFrame, text: str, resources: EnrichmentResources, steps=STEPS) -> DataFrame:
    """Detect, translate, then score and tag the **translated** text of every row.

    All steps run once per distinct text and are joined back to the rows once.
    """
    return attach(df, text, enrich_texts(text_table(df, text), resources, steps))


ENRICHMENT_KEYS = ["SourceLanguageCode", "TargetLanguageCode", "TranslatedText", "Sentiment", "SentimentScore", "Entities"]


def merge_into_record(record_json: Column) -> Column:
    """Merge enrichment columns into a JSON object record; new keys win.

    Unknown keys of the record are kept.  ``Entities`` is written as a list of
    one-entry ``{text: type}`` objects.
    """
    new = F.struct(
        F.col("SourceLanguageCode"),
        F.col("TargetLanguageCode"),
        F.col("TranslatedText"),
        F.col("Sentiment"),
        F.struct("Positive", "Negative", "Neutral", "Mixed").alias("SentimentScore"),
        F.transform(F.col("Entities"), lambda e: F.create_map(e["text"], e["type"])).alias("Entities"),
    )
    new_map = F.try_variant_get(F.parse_json(F.to_json(new, {"ignoreNullFields": "false"})), "$", "map<string,variant>")
    old_map = F.try_variant_get(F.try_parse_json(record_json), "$", "map<string,variant>")
    kept = F.map_filter(old_map, lambda k, v: ~F.array_contains(F.array(*[F.lit(k2) for k2 in ENRICHMENT_KEYS]), k))
    return F.to_json(F.map_concat(kept, new_map))


def train_language_profiles(docs: DataFrame, text: str, label: str) -> DataFrame:
    """Learn ``(lang, token, weight)`` profiles from a labelled corpus.

    Tokens are counted per language.  A token's weight in a language grows
    with how frequent it is there and how specific it is to that language:
    ``p(t|l)^2 / sum_l' p(t|l')``, scaled to whole numbers of at least 1.
    Every token seen is kept.
    """
    tokens = docs.where(F.col(label).isNotNull() & F.col(text).isNotNull()).select(
        F.col(label).alias("lang"), F.explode(language_tokens(F.col(text))).alias("token")
    )
    counts = tokens.groupBy("lang", "token").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").withColumn("p", F.col("n") / F.col("total"))
    spread = shares.groupBy("token").agg(F.sum("p").alias("p_all"))
    weight = F.ceil(F.lit(WEIGHT_SCALE) * F.col("p") * F.col("p") / F.col("p_all")).cast("bigint")
    return shares.join(spread, "token").select("lang", "token", weight.alias("weight"))
