"""Secrets in texts, and the weaker parts of credentials that only count together.

Keys, tokens and labelled passwords are reported wherever they stand.  A user name, a short password, an
unlabelled key or an address says nothing alone, but next to each other they give access.  So these
weak parts are joined, within a section of a text, with the parts of other roles that start near them,
and reported only if one complements them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from captionflow.llm.staging import Workspace

IDENTIFIER, SECRET, ENDPOINT = "identifier", "secret", "endpoint"
#: Roles that complete a weak part of each role.
COMPLEMENTS = {IDENTIFIER: (SECRET,), SECRET: (IDENTIFIER, ENDPOINT), ENDPOINT: (SECRET,)}


@dataclass(frozen=True)
class Part:
    """What a kind of part looks like.  ``fits`` is a second pattern that the found text must match as well."""

    kind: str
    role: str | None
    pattern: str
    fits: str = ""
    weak: bool = False


_LABELLED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kinds in the order in which parts that start together are reported.
PARTS = (
    Part("assign", SECRET, _LABELLED, r"[A-Za-z0-9+/_.=-]{8}\z"),
    Part("access", IDENTIFIER, r"AKIA[A-Z0-9]+", r"^.{16}"),
    Part("hex", None, r"[0-9a-f]{32,}"),
    Part("short", SECRET, _LABELLED, r"(?<![A-Za-z0-9+/_.=-])(?=[A-Za-z+/_.=-]*[0-9])[A-Za-z0-9+/_.=-]{4,7}\z", weak=True),
    Part("key", SECRET, r"(?<![A-Za-z0-9+/=_.-])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_.-])", weak=True),
    Part("user", IDENTIFIER, r"""(?i)\b(user(_?name)?|login|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[a-z0-9_.@+-]{3,}""", weak=True),
    Part("address", ENDPOINT, r"""(?i)\b([a-z][a-z0-9+.-]{1,20}://|(host|endpoint|server)["']?\x20*[:=]\x20*["']?)[a-z0-9][^\s"'<>]{2,}""", weak=True),
)


def _found(text: Column, part: Part, number: int) -> Column:
    """Matches of one kind, left to right: characters before each since the last one, its length, the
    ends of sections passed on the way, and whether it counts."""
    def describe(match: Column, gap: Column) -> Column:
        fits = match.rlike(part.fits) if part.fits else F.lit(True)
        return F.struct(F.lit(number).alias("kind"), F.length(gap).alias("gap"), F.length(match).alias("length"),
                        (F.size(F.split(gap, r"\n\s*\n")) - 1).alias("sections"), (match.isNotNull() & fits).alias("counts"))
    found = F.zip_with(F.regexp_extract_all(text, F.lit(part.pattern), 0), F.split(text, part.pattern), describe)
    return F.when(text.rlike(part.pattern), found)


def _placed(found: DataFrame) -> DataFrame:
    """One row per match that counts, with ``start``, ``end`` (in characters) and ``section`` in its text."""
    so_far = Window.partitionBy("row", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    flat = found.select("row", F.explode("found").alias("matches")).select("row", F.posexplode("matches").alias("nth", "match"))
    return (flat.select("row", "nth", "match.*").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
            .withColumn("section", F.sum("sections").over(so_far)).where("counts")
            .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end", "section"))


def _complemented(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complement starting at most ``reach`` characters away in their section.

    Parts are counted in stretches of ``reach`` characters.  Of a stretch only the first and last start
    of each role matter to its neighbours, so the join has one row per stretch and role, not one per pair.
    """
    role = F.element_at(F.array(*[F.lit(part.role) for part in PARTS]), F.col("kind") + 1)
    weak = F.element_at(F.array(*[F.lit(part.weak) for part in PARTS]), F.col("kind") + 1)
    parts = parts.withColumn("role", role).withColumn("stretch", F.floor(F.col("start") / reach))
    ends = parts.where("role is not null").groupBy("row", "section", "stretch", "role").agg(
        F.min("start").alias("first"), F.max("start").alias("last"))
    wanted = F.create_map(*[x for name, others in COMPLEMENTS.items() for x in (
        F.lit(name), F.array(*map(F.lit, (r for r in COMPLEMENTS if name in COMPLEMENTS[r]))))])
    seen = ends.select("row", "section", F.explode(wanted[F.col("role")]).alias("role"), "stretch", "first", "last")
    near = (seen.withColumn("to", F.explode(F.array(*map(F.lit, (-1, 0, 1)))))
            .groupBy("row", "section", "role", (F.col("stretch") + F.col("to")).alias("stretch"))
            .agg(F.max(F.when(F.col("to") == 1, F.col("last"))).alias("before"),
                 F.max(F.col("to") == 0).alias("beside"),
                 F.min(F.when(F.col("to") == -1, F.col("first"))).alias("after")))
    linked = (F.col("beside") | F.coalesce(F.col("start") - F.col("before") <= reach, F.lit(False))
              | F.coalesce(F.col("after") - F.col("start") <= reach, F.lit(False)))
    return parts.where(weak).join(near, ["row", "section", "role", "stretch"]).where(linked).select("row", "kind", "start", "end")


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Find secrets in the ``text`` of every document, whole.

    One row per document: ``doc_id`` and ``spans``, an array of (``start``, ``kind``, ``end``, ``weak``) by
    start, then in the order of ``PARTS``; offsets count characters and ``end`` is exclusive.  Parts of
    different kinds may overlap.  A section ends at an empty line.  Null and empty texts have no spans,
    repeated rows give equal results, a null ``doc_id`` is kept, and other columns are ignored.
    """
    work = Workspace(docs.sparkSession, "secrets")
    texts = [_found(F.col("text"), part, number) for number, part in enumerate(PARTS)]
    found = work.save(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                  F.filter(F.array(*texts), lambda matches: matches.isNotNull()).alias("found")), "found")
    parts = work.save(_placed(found.where(F.size("found") > 0)), "parts")
    strong = [number for number, part in enumerate(PARTS) if not part.weak]
    spans = parts.where(F.col("kind").isin(strong)).select("row", "kind", "start", "end").union(_complemented(parts, reach))
    span = F.struct("start", "kind", "end")
    listed = spans.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    names, weak = (F.array(*[F.lit(getattr(part, name)) for part in PARTS]) for name in ("kind", "weak"))
    named = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), F.get(names, s["kind"]).alias("kind"), s["end"].alias("end"), F.get(weak, s["kind"]).alias("weak")))
    return (found.select("row", "doc_id").join(listed, "row", "left")
            .select("doc_id", F.coalesce(named, F.array().cast("array<struct<start:bigint,kind:string,end:bigint,weak:boolean>>")).alias("spans")))
