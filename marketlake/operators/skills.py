"""Dictionary skill tagging as a token join.

An alias is found in a text where it occurs as a literal between word
boundaries (``\\b`` on both sides), word characters being letters, digits and
'_' of any script. Matches may overlap, so every alias is tested on its own.

Instead of scanning each text once per alias, texts and aliases are cut into
the same tokens: maximal runs of word characters, and single other
characters. An alias then occurs with a boundary on both sides exactly where
its token sequence occurs in the text's token sequence, plus one check per
punctuation edge (``\\b`` before a leading '.' needs a word run right before
it, ``\\b`` after a trailing '#' needs one right after it). So each text is
tokenised once, every token is probed against the aliases' first tokens in a
hash join, and only the few candidates are confirmed by comparing token
slices. Work grows with text length, not with text length times dictionary
size.

The join side is the alias table. It is broadcast when its row count is below
a checked bound and shuffled otherwise, so a dictionary of any size works.

Tagging postings takes a shorter way while the dictionary is small enough to
stand in the query itself (``_tag_in_place``): only the aliases found in a text
become rows, and no posting is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import config

WORD_CHAR = r"[\p{L}\p{N}_]"
# Tokens: a maximal run of word characters, or any single other character.
TOKEN_PATTERN = r"[\p{L}\p{N}_]+|[^\p{L}\p{N}_]"
_STARTS_WITH_WORD = "^" + WORD_CHAR
_BETWEEN_WORDS = r"[^\p{L}\p{N}_]+"

# Dictionaries with at most this many aliases are broadcast to the tasks.
MAX_BROADCAST_ALIASES = 200_000

# Dictionaries with at most this many aliases stand in the query itself.
MAX_LISTED_ALIASES = 2_000


def skill_dictionary(referentiel: DataFrame) -> DataFrame:
    """One row per lower-cased alias with the skill and family of its last definition.

    Entries are ordered by ``id_entree`` and aliases by list position; a later
    definition of the same lower-cased alias replaces an earlier one.
    """
    defs = alias_definitions(referentiel)
    return defs.groupBy("alias").agg(
        F.max_by(F.struct("competence", "famille"), F.struct("id_entree", "pos")).alias("d")
    ).select("alias", "d.competence", "d.famille")


def alias_definitions(referentiel: DataFrame) -> DataFrame:
    """Every (entry, position, lower-cased alias) of the dictionary, empty lists giving none."""
    return (
        referentiel.select("id_entree", "competence", "famille", F.posexplode("aliases").alias("pos", "alias_brut"))
        .where(F.col("alias_brut").isNotNull())
        .withColumn("alias", F.lower("alias_brut"))
        .drop("alias_brut")
    )


def dictionary_conflicts(referentiel: DataFrame) -> DataFrame:
    """Aliases defined more than once, with the skills they name and the one kept."""
    defs = alias_definitions(referentiel)
    return (
        defs.groupBy("alias")
        .agg(
            F.count(F.lit(1)).alias("nb_definitions"),
            F.array_sort(F.collect_set("competence")).alias("competences"),
            F.max_by("competence", F.struct("id_entree", "pos")).alias("retenue"),
        )
        .where(F.col("nb_definitions") > 1)
    )


def tokens(text: Column) -> Column:
    """Tokens of a text; never null (a null text has no tokens).

    Being non-nullable also keeps the optimizer from inferring an
    "is not null" filter on the tokens and pushing it, with the tokenising
    regex, below a repartition into the scan.
    """
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), F.lit(0)), F.array().cast("array<string>"))


def alias_patterns(dictionary: DataFrame) -> DataFrame:
    """Token form of each alias, with its boundary rules, ready for the join."""
    toks = tokens(F.col("alias"))
    return (
        dictionary.withColumn("a_tokens", toks)
        .where(F.size("a_tokens") > 0)
        .select(
            "competence",
            "famille",
            F.length("alias").alias("alias_len"),
            "a_tokens",
            F.size("a_tokens").alias("n_tok"),
            F.col("a_tokens")[0].alias("lead"),
            (~F.substring("alias", 1, 1).rlike(_STARTS_WITH_WORD)).alias("lead_nonword"),
            (~F.substring("alias", -1, 1).rlike(_STARTS_WITH_WORD)).alias("trail_nonword"),
        )
    )


def _with_neighbours(exploded: DataFrame, key_cols: Sequence[str], patterns: DataFrame) -> DataFrame:
    """Tokens ready for a shuffle: each with the one before it and as many after it as the longest alias needs.

    So the shuffle grows with the length of the texts, not with its square.
    Spaces and other signs are most of a text's tokens; only those that begin
    an alias are kept.
    """
    # The signs are single characters, so there are few of them.
    sign = F.when(F.col("lead_nonword"), F.col("lead"))
    bounds = patterns.agg(F.max("n_tok").alias("longest"), F.collect_set(sign).alias("signs")).first()
    wanted = F.col("_tok").rlike(_STARTS_WITH_WORD) | F.col("_tok").isin(bounds.signs)
    return exploded.where(wanted).select(
        *key_cols,
        "_tok",
        F.get("_toks", F.col("_pos") - 1).alias("_before"),
        F.slice("_toks", F.col("_pos") + 1, F.lit((bounds.longest or 0) + 1)).alias("_ahead"),
    )


def find_aliases(
    rows: DataFrame,
    key_cols: Sequence[str],
    text: Column,
    patterns: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ALIASES,
    boundary: str = "word",
) -> DataFrame:
    """Every (row key, alias) occurrence with word boundaries, as (key..., competence, famille, alias_len).

    One output row per alias found at least once per text position; callers
    aggregate to one row per skill.

    ``boundary="word"`` gives regex ``\\b`` semantics on both sides of the
    alias. ``boundary="lookaround"`` instead requires the characters right
    before and right after the alias to be absent or non-word characters,
    whatever the alias's own edges, so a bare 'c#' or '.net' matches while
    '.net' inside 'asp.net' does not.
    """
    if boundary not in ("word", "lookaround"):
        raise ValueError(f"unknown boundary rule: {boundary}")
    keyed = rows.select(*key_cols, tokens(text).alias("_toks"))
    # The outer form keeps the optimizer from inferring a "has tokens" filter,
    # which it would push below a repartition and so tokenise every text
    # twice; the null token of an empty text never joins.
    exploded = keyed.select(*key_cols, "_toks", F.posexplode_outer("_toks").alias("_pos", "_tok"))
    toks = F.col("_toks")
    pos = F.col("_pos")
    n = F.col("n_tok")
    if patterns.count() <= max_broadcast:
        joined = exploded.join(F.broadcast(patterns), F.col("_tok") == F.col("lead"))
        before = F.get(toks, pos - 1)
        after = F.get(toks, pos + n)
        same = F.slice(toks, pos + 1, n) == F.col("a_tokens")
    else:
        joined = _with_neighbours(exploded, key_cols, patterns).join(patterns, F.col("_tok") == F.col("lead"))
        before = F.col("_before")
        after = F.get("_ahead", n)
        same = F.slice("_ahead", 1, n) == F.col("a_tokens")
    if boundary == "word":
        # \b next to a punctuation edge needs a word character on the other side.
        edges = (~F.col("lead_nonword") | F.coalesce(before.rlike(_STARTS_WITH_WORD), F.lit(False))) & (
            ~F.col("trail_nonword") | F.coalesce(after.rlike(_STARTS_WITH_WORD), F.lit(False))
        )
    else:
        # Neighbours must be absent or non-word; next to a word edge this holds
        # by construction, since word runs are maximal tokens.
        edges = (~F.col("lead_nonword") | ~F.coalesce(before.rlike(_STARTS_WITH_WORD), F.lit(False))) & (
            ~F.col("trail_nonword") | ~F.coalesce(after.rlike(_STARTS_WITH_WORD), F.lit(False))
        )
    ok = same & edges
    return joined.where(ok).select(*key_cols, "competence", "famille", "alias_len")


def skills_per_key(found: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """One row per (key, skill); the family is that of the longest matching alias."""
    return found.groupBy(*key_cols, "competence").agg(F.max_by("famille", "alias_len").alias("famille"))


def _present(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != F.lit("")), c)


def posting_text(competences_brut: Column, description: Column) -> Column:
    """Skill list and description, each used when present, joined by a space, lower-cased."""
    return F.lower(F.concat_ws(" ", _present(competences_brut), _present(description)))


def _tag_in_place(
    rows: DataFrame, key_cols: Sequence[str], text: Column, context_cols: Sequence[str], patterns: DataFrame, boundary: str
) -> DataFrame:
    """``tag_rows`` with the dictionary looked up in the query itself: rows stay in their tasks.

    An alias can only occur in a text that has the alias's first word as a
    whole word. That is all it takes for an alias of one word; the others are
    then searched for in the text.
    """
    is_word = F.transform("a_tokens", lambda t: t.rlike(_STARTS_WITH_WORD))
    single, longer = [], {}
    ranked: dict[str, list[tuple]] = {}
    for tokens_, words, skill, family, length in patterns.select("a_tokens", is_word, "competence", "famille", "alias_len").collect():
        alias = "".join(tokens_)
        ranked.setdefault(skill, []).append((-length, family, alias))
        if words == [True]:
            single.append(alias)
            continue
        literal = "".join(f"\\x{{{ord(c):x}}}" for c in alias)
        # \b next to a punctuation edge needs a word character on the other side.
        before, after = ("!" if edge or boundary != "word" else "=" for edge in (words[0], words[-1]))
        # The literal comes first, as the search for it is fastest then.
        pattern = f"{literal}(?{after}{WORD_CHAR})(?<{before}{WORD_CHAR}{literal})"
        first = next((t for t, w in zip(tokens_, words) if w), "")
        longer.setdefault(first, []).append(F.struct(F.lit(alias).alias("alias"), F.lit(pattern).alias("pattern")))

    # A skill may be found through several aliases: the longest gives its family, the others give way.
    named = [
        (alias, skill, family, [a for *_, a in own[:i]])
        for skill, own in ((s, sorted(o)) for s, o in ranked.items())
        for i, (_, family, alias) in enumerate(own)
    ]
    names = rows.sparkSession.createDataFrame(named, "_alias string, competence string, famille string, _better array<string>")
    # The empty word stands for aliases without any word.
    words = F.concat(F.split("_text", _BETWEEN_WORDS), F.array(F.lit("")))
    first_words = F.array_distinct(F.filter(words, lambda w: w.isin(*single, *longer)))
    hits = F.filter("_words", lambda w: w.isin(*single))
    if longer:
        aliases = F.create_map(*[c for word, own in longer.items() for c in (F.lit(word), F.array(*own))])
        occurs = lambda a: F.contains("_text", a["alias"]) & F.rlike("_text", a["pattern"])
        begun = F.filter("_words", lambda w: w.isin(*longer))
        hits = F.concat(hits, F.flatten(F.transform(begun, lambda w: F.filter(aliases[w], occurs)["alias"])))
    return (
        rows.select(*key_cols, *context_cols, F.coalesce(text, F.lit("")).alias("_text"))
        .select("*", first_words.alias("_words"))
        .select(*key_cols, *context_cols, hits.alias("_hits"))
        .select("*", F.explode_outer("_hits").alias("_alias"))
        .join(F.broadcast(names), "_alias", "left")
        .where(F.col("_alias").isNull() | ~F.arrays_overlap("_better", "_hits"))
        .select(*key_cols, *context_cols, "competence", "famille")
    )


def tag_rows(
    rows: DataFrame,
    key_cols: Sequence[str],
    text: Column,
    context_cols: Sequence[str],
    patterns: DataFrame,
    max_broadcast: int = MAX_BROADCAST_ALIASES,
    boundary: str = "word",
) -> DataFrame:
    """One row per input row and skill found, carrying the row's context columns.

    A row without any skill yields one placeholder row (competence
    'non_détecté', famille 'inconnu'). With a small dictionary no row is
    shuffled. With a larger one, context rides on a marker row per input row;
    markers and matches meet in a single aggregation keyed by the row key, so
    the wide input columns are never shuffled.
    """
    if boundary not in ("word", "lookaround"):
        raise ValueError(f"unknown boundary rule: {boundary}")
    if 0 < patterns.count() <= min(max_broadcast, MAX_LISTED_ALIASES):
        tagged = _tag_in_place(rows, key_cols, text, context_cols, patterns, boundary)
        return tagged.withColumns(
            {
                "competence": F.coalesce("competence", F.lit(config.NO_SKILL)),
                "famille": F.when(F.col("competence").isNull(), F.lit(config.NO_SKILL_FAMILY)).otherwise(F.col("famille")),
            }
        )
    match_type = "struct<competence:string,neg_len:int,famille:string>"
    markers = rows.select(
        *key_cols,
        *[F.col(c) for c in context_cols],
        F.lit(None).cast(match_type).alias("_m"),
    )
    found = find_aliases(rows, key_cols, text, patterns, max_broadcast, boundary)
    hits = found.select(
        *key_cols,
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in context_cols],
        F.struct("competence", (-F.col("alias_len")).cast("int").alias("neg_len"), "famille").alias("_m"),
    )
    grouped = (
        markers.unionByName(hits)
        .groupBy(*key_cols)
        .agg(
            *[F.first(c, ignorenulls=True).alias(c) for c in context_cols],
            # A set: repeated occurrences of one alias collapse inside each task,
            # before the shuffle.
            F.array_sort(F.collect_set("_m")).alias("_ms"),
        )
    )
    # Sorted by skill then longest alias first: keep the first entry of each skill.
    deduped = grouped.withColumn(
        "_ms",
        F.filter(
            "_ms",
            lambda m, i: (i == 0) | (m["competence"] != F.get(F.col("_ms"), i - 1)["competence"]),
        ),
    )
    out = deduped.select(*key_cols, *context_cols, F.explode_outer("_ms").alias("_m"))
    return out.select(
        *key_cols,
        *context_cols,
        F.coalesce(F.col("_m.competence"), F.lit(config.NO_SKILL)).alias("competence"),
        F.when(F.col("_m").isNull(), F.lit(config.NO_SKILL_FAMILY)).otherwise(F.col("_m.famille")).alias("famille"),
    )
