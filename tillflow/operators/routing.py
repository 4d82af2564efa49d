"""Screening, scoring and routing parsed mail to vendors.

Vendor rules are configuration with one row per vendor, so each vendor's
score compiles to one Column expression over the parsed message; a message's
scores, its winner and its attachment choices are projections of that single
row. Nothing is joined or shuffled, and each message is parsed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.config import VendorRule, VendorRules

# Report-name patterns of portal notifications, tried in order; the capture
# is the shortest text that does not cross a line break.
REPORT_NAME_PATTERNS = (
    r"run ([^\n]+?) is now available",
    r"Data on Demand run ([^\n]+?) is",
    r"your ([^\n]+?) is now available",
)


def _count(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [f.cast("int") for f in flags], F.lit(0))


def _any(flags: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, flags, F.lit(False))


def attachment_names() -> Column:
    return F.transform(F.col("attachments"), lambda a: F.lower(a["filename"]))


def _contains(keyword: str):
    """One-argument predicate for ``F.filter`` (a second argument would be the index)."""
    def test(name: Column) -> Column:
        return name.contains(F.lit(keyword))
    return test


def vendor_score(rule: VendorRule) -> Column:
    """Substring evidence that a parsed message comes from ``rule``'s vendor.

    3 per configured sender in From; per keyword, 1 for each of From,
    Reply-To, Subject and body containing it; 1 once if any subject filter is
    in the subject; 1 per attachment name containing a keyword.
    """
    texts = [F.col("from_addr"), F.col("reply_to"), F.col("subject"), F.col("body")]
    senders = [F.col("from_addr").contains(F.lit(s.lower())).cast("int") * 3 for s in rule.senders]
    keywords = [t.contains(F.lit(k)) for k in rule.keywords for t in texts]
    subject = _any([F.col("subject").contains(F.lit(f)) for f in rule.subject_filters])
    names = attachment_names()
    in_names = [F.size(F.filter(names, _contains(k))) for k in rule.keywords]
    total = reduce(lambda a, b: a + b, senders, F.lit(0)) + _count(keywords) + subject.cast("int")
    total = reduce(lambda a, b: a + b, in_names, total)
    return total.cast("int")


def is_notification(rules: VendorRules) -> Column:
    """From contains a configured portal notification sender (case ignored)."""
    return _any([F.col("from_addr").contains(F.lit(s.lower())) for s in rules.notify_senders()])


def skip_reason() -> Column:
    """``empty_email``, ``no_sender`` or NULL for a usable message."""
    return (F.when(F.col("empty"), F.lit("empty_email"))
            .when(~F.col("has_from"), F.lit("no_sender")))


def scorable(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """Usable messages that are not portal notifications."""
    return parsed.where(skip_reason().isNull() & ~is_notification(rules))


def with_scores(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """Add ``scores``: an array of (score, -position, vendor), one per vendor."""
    entries = [F.struct(vendor_score(r).alias("score"), F.lit(-r.position).alias("neg_position"),
                        F.lit(r.vendor).alias("vendor")) for r in rules]
    return parsed.withColumn("scores", F.array(*entries))


def score_vendors(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """One row per scorable message and configured vendor."""
    scored = with_scores(scorable(parsed, rules), rules)
    return scored.select("object_key", F.explode("scores").alias("s")).select(
        "object_key", F.col("s.vendor").alias("vendor"), F.col("s.score").alias("score"))


def with_route(scored: DataFrame) -> DataFrame:
    """Add ``vendor``, ``score`` and ``status`` from the best score.

    Ties go to the lowest configured position; a best score of 0 is
    ``unknown_vendor``.
    """
    best = F.array_max(F.col("scores"))
    routed = best["score"] > 0
    return (scored.withColumn("score", best["score"])
            .withColumn("vendor", F.when(routed, best["vendor"]))
            .withColumn("status", F.when(routed, F.lit("routed")).otherwise(F.lit("unknown_vendor"))))


def route_messages(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    return with_route(with_scores(scorable(parsed, rules), rules)).select(
        "object_key", "vendor", "score", "status")


def keep_attachment(rules: VendorRules, filename: Column) -> Column:
    """A vendor file filter is in the lower-cased name, or a subject filter in the subject."""
    def rule_keep(rule: VendorRule) -> Column:
        name = F.lower(filename)
        files = [name.contains(F.lit(f)) for f in rule.file_filters]
        subjects = [F.col("subject").contains(F.lit(f)) for f in rule.subject_filters]
        return _any(files + subjects)
    return rules.by_vendor(F.col("vendor"), rule_keep, default=False)


def routed_attachments(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """One row per attachment of a routed message, with ``keep``."""
    routed = with_route(with_scores(scorable(parsed, rules), rules)).where(F.col("status") == "routed")
    atts = routed.select("object_key", "vendor", "subject", F.explode("attachments").alias("a"))
    return atts.select("object_key", F.col("a.att_no").alias("att_no"), "vendor",
                       F.col("a.filename").alias("filename"), F.col("a.content").alias("content"),
                       F.col("a.size").alias("size"), "subject") \
        .withColumn("keep", keep_attachment(rules, F.col("filename")))


def select_attachments(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    return routed_attachments(parsed, rules).select("object_key", "att_no", "vendor", "filename", "keep")


def landed_files(parsed: DataFrame, rules: VendorRules, prefix: str = "pos-files") -> DataFrame:
    """Attachments to land: kept attachments of routed messages."""
    kept = routed_attachments(parsed, rules).where(F.col("keep"))
    return kept.select(
        "object_key", "vendor", "filename",
        F.concat(F.lit(prefix + "/"), F.col("vendor"), F.lit("/"), F.col("filename")).alias("landed_path"),
        "content", F.col("size").cast("bigint"))


def unknown_vendor_alerts(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """Messages no vendor claims, with sender, subject and every vendor's score."""
    scored = with_route(with_scores(scorable(parsed, rules), rules))
    scores = F.map_from_entries(F.transform("scores", lambda s: F.struct(s["vendor"], s["score"])))
    return scored.where(F.col("status") == "unknown_vendor").select(
        "object_key", "from_addr", "subject", scores.alias("scores"))


def report_name(body: Column) -> Column:
    """Report name announced in a portal notification body, else NULL."""
    captures = []
    for pattern in REPORT_NAME_PATTERNS:
        rx = "(?iu)" + pattern
        captures.append(F.when(body.rlike(rx), F.regexp_replace(F.regexp_extract(body, rx, 1),
                                                                r"^\s+|\s+$", "")))
    return F.coalesce(*captures)


def portal_notifications(parsed: DataFrame, rules: VendorRules) -> DataFrame:
    """Portal notifications with the report name to fetch (NULL when absent)."""
    notes = parsed.where(~F.col("empty") & is_notification(rules))
    return notes.select("object_key", report_name(F.col("raw_body")).alias("report_name"))
