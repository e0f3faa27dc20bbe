"""Replace personal data (PII) with keyed surrogates, using only built-in Spark functions.

Each entity maps to one surrogate across the corpus, regardless of spacing or capitalisation, so
references stay consistent. Different entities get different surrogates, and no surrogate equals a
value detected anywhere in the corpus. Only documents that contain PII are shuffled.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions.control import prevent_filter_pushdown
from reelrank.llm import entities
from reelrank.llm.entities import CARD, EMAIL, IBAN, IPV6, NATIONAL_ID, PHONE, SECRET
from reelrank.llm.names import SCRIPTS, Script
from reelrank.llm.surrogates import surrogate
from reelrank.operators.skew import join_skewed, repartition_small_scan, union_all
from reelrank.sources.scratch import materialize

MAX_ATTEMPTS = 64

# Entity kinds normalised by stripping separators and by lowercasing, respectively.
_KINDS_WITH_SEPARATORS = (CARD, IBAN, NATIONAL_ID, PHONE)
_CASE_INSENSITIVE_KINDS = (EMAIL, IPV6)


def replace_personal_data(
    docs: DataFrame,
    key: str,
    count_as: str | None = None,
    scripts: Sequence[Script] = SCRIPTS,
) -> DataFrame:
    """Replace PII in the text column of ``docs`` with surrogates.

    All rows and columns are preserved, and null, empty and PII-free texts are unchanged.
    ``count_as`` names a column to add or overwrite with the number of replacements.

    The result is deterministic for a given key and corpus. Anyone with the key can verify guesses
    of an original value, and the key's hash appears in query plans. Original values are also
    written to scratch tables.
    """
    if not key:
        raise ValueError("surrogates need a key")
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row.text")
    has_pii = entities.contains_pii(text, scripts)
    pii_docs = repartition_small_scan(rows).where(has_pii)
    pii_docs = pii_docs.withColumns(
        {
            "digest": F.unhex(F.sha2(text, 256)),
            "people": entities.extract_person_names(text, scripts),
        }
    )
    pii_docs = materialize(pii_docs, "personal")
    mentions = materialize(_extract_mentions(pii_docs), "mentions")

    surrogates = assign_surrogates(mentions.select("entity.*"), key, scripts)
    surrogates = surrogates.select(
        F.struct("kind", "value").alias("entity"), "surrogate"
    )
    sorted_replacements = F.sort_array(
        F.collect_list(F.struct("place", _format_surrogate().alias("text")))
    )
    mentions_by_text = join_skewed(mentions, surrogates, "entity").groupBy("digest")
    replacements = mentions_by_text.agg(sorted_replacements.text.alias("replacements"))
    segments = F.split(text, entities.mention_pattern(F.col("people")))

    def build_output_row(new_text: Column, count: Column) -> Column:
        row = F.col("row").withField("text", new_text)
        if count_as:
            row = row.withField(f"`{count_as}`", count.cast("long"))
        return row.alias("row")

    # False positives, such as two consecutive titles, have no replacements.
    insertions = F.coalesce("replacements", F.array())
    rewritten = join_skewed(pii_docs, replacements, "digest", "left").select(
        build_output_row(_interleave(segments, insertions), F.size(insertions))
    )
    unchanged = rows.where(~has_pii).select(build_output_row(text, F.lit(0)))
    return unchanged.unionByName(rewritten).select("row.*")


def assign_surrogates(
    detected: DataFrame, key: str, scripts: Sequence[Script] = SCRIPTS
) -> DataFrame:
    """Assign each distinct (kind, value) a unique surrogate that matches no original value.

    Candidates are generated from a keyed hash. An entity retries if its candidate is already in
    use or collides with that of an entity that sorts first. Each attempt is materialized and
    processes only the entities that are still unassigned.
    """
    kind, value = F.col("kind"), F.col("value")
    key_hash = F.lit(hashlib.sha256(key.encode()).hexdigest())
    pending = all_entities = materialize(
        detected.select(kind, value).distinct(), "entities"
    )
    reserved = [all_entities.select(value.alias("surrogate"))]
    assigned = []
    for attempt in range(MAX_ATTEMPTS):
        inner_hash = F.sha2(
            F.concat_ws("\n", key_hash, F.lit(str(attempt)), kind, value), 256
        )
        seeded = pending.withColumn(
            "seed", prevent_filter_pushdown(F.sha2(F.concat(key_hash, inner_hash), 256))
        )
        candidate = surrogate(kind, value, F.col("seed"), attempt, scripts)
        accepted = (
            seeded.withColumn("surrogate", prevent_filter_pushdown(candidate))
            .groupBy("surrogate")
            .agg(F.min(F.struct(kind, value)).alias("entity"))
            .join(union_all(reserved), "surrogate", "left_anti")
        )
        assigned.append(
            materialize(accepted.select("entity.*", "surrogate"), "surrogates")
        )
        if assigned[-1].count() == pending.count():
            return union_all(assigned)
        reserved.append(assigned[-1].select("surrogate"))
        pending = materialize(
            pending.join(assigned[-1], ["kind", "value"], "left_anti"), "entities"
        )
    raise RuntimeError(
        f"some values found no free surrogate in {MAX_ATTEMPTS} attempts"
    )


def _extract_mentions(pii_docs: DataFrame) -> DataFrame:
    """Return the position, raw text and normalised entity of each mention per distinct text."""
    people = F.col("people")
    mention = F.col("mention")
    kind = F.col("kind")

    def classify(mention: Column) -> Column:
        return F.struct(
            mention.alias("mention"),
            entities.classify_mention(mention, people).alias("kind"),
        )

    matches = F.regexp_extract_all("row.text", entities.mention_pattern(people), 0)
    exploded = pii_docs.select("digest", F.posexplode(F.transform(matches, classify)))
    value = (
        F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            F.regexp_replace(mention, "[^A-Z0-9]", ""),
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(mention))
        .when(kind == SECRET, F.regexp_replace(mention, entities.SECRET_LEAD, ""))
        .otherwise(mention)
    )
    distinct_mentions = exploded.select(
        "digest", F.col("pos").alias("place"), "col.*"
    ).distinct()
    return distinct_mentions.withColumn("entity", F.struct(kind, value.alias("value")))


def _format_surrogate() -> Column:
    """Format the surrogate with the separators, case or prefix of the original mention."""
    mention = F.col("mention")
    kind = F.col("kind")
    raw_surrogate = F.col("surrogate")
    return (
        F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            _interleave(F.split(mention, "[A-Z0-9]"), F.split(raw_surrogate, "")),
        )
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS) & ~mention.rlike(r"\p{Ll}"),
            F.upper(raw_surrogate),
        )
        .when(
            kind == SECRET,
            F.concat(F.regexp_extract(mention, entities.SECRET_LEAD, 0), raw_surrogate),
        )
        .otherwise(raw_surrogate)
    )


def _interleave(segments: Column, insertions: Column) -> Column:
    pairs = F.zip_with(
        segments, insertions, lambda left, right: F.concat_ws("", left, right)
    )
    return F.array_join(pairs, "")
