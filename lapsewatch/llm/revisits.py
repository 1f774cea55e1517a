"""Reconstruct full responses from a crawl's "304 Not Modified" revisit records.

A revisit record has no body; it confirms that an earlier capture is still valid. Each revisit is as-of joined to the
latest earlier full response for the same canonical URL. The join is a forward fill over narrow, range-partitioned rows,
which avoids row explosion and spreads a skewed URL (even one with a third of all records) across many tasks. Bodies
are shuffled once, and only if a revisit has validated them.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.staging import MAX_BROADCAST_IDS, staged, stored
from lapsewatch.llm.urls import with_canonical_url
from lapsewatch.operators.joins import salted_join

RESOLVED = "resolved"
NO_ORIGINAL = "no_original"
MISMATCH = "validator_mismatch"
UNVALIDATED = "unvalidated"
# Headers that a 304 must not update (RFC 9111, section 3): hop-by-hop headers and those describing the stored body.
PROTECTED_HEADERS = (
    *("connection", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"),
    *(
        "proxy-authenticate",
        "proxy-authentication-info",
        "proxy-authorization",
        "proxy-connection",
    ),
    *(
        "content-length",
        "content-encoding",
        "content-range",
        "content-md5",
        "content-digest",
    ),
)


def header_values(headers: Column | str, name: str) -> Column:
    """Return all values of the header ``name``, which must be given in lowercase."""
    return F.filter(headers, lambda header: F.lower(header["name"]) == name).value


def merge_headers(original: Column, revisit: Column) -> Column:
    """Merge revisit headers into the original's. Each updatable header replaces all headers of the same name."""
    hop_by_hop_names = F.split(
        F.lower(F.concat_ws(",", header_values(revisit, "connection"))), r"\s*,\s*"
    )

    def is_updatable(header: Column) -> Column:
        name = F.lower(header["name"])
        return ~name.isin(*PROTECTED_HEADERS) & ~F.array_contains(
            hop_by_hop_names, name
        )

    def apply_updates(updates: Column) -> Column:
        def is_retained(header: Column) -> Column:
            return ~F.exists(
                updates,
                lambda update: F.lower(update["name"]) == F.lower(header["name"]),
            )

        return F.concat(F.filter(F.nvl(original, F.array()), is_retained), updates)

    return F.transform(
        F.array(F.filter(F.nvl(revisit, F.array()), is_updatable)), apply_updates
    )[0]


def _is_full_response() -> Column:
    return F.expr("warc_type = 'response' AND status = 200 AND truncated IS NOT TRUE")


def _is_not_modified() -> Column:
    return F.expr(
        "warc_type = 'revisit' AND nvl(endswith(profile, '/server-not-modified'), status = 304)"
    )


def _capture_key() -> Column:
    """Build a surrogate key that identifies a response even if its record id is missing or duplicated."""
    return F.unhex(
        F.md5(F.to_json(F.struct("record_id", "url", F.unix_micros("fetched_at"))))
    ).alias("capture")


def _cache_validators() -> Column:
    """Extract the cache validators. ETags are normalized for weak comparison, as in conditional requests."""
    etag, last_modified = (
        F.get(header_values("headers", name), 0) for name in ("etag", "last-modified")
    )
    return F.struct(
        F.regexp_replace(etag, "^W/", "").alias("etag"),
        last_modified.alias("modified"),
        "payload_digest",
    )


def _revisit_outcome() -> Column:
    """Classify a revisit. ETags override dates (RFC 9110, section 13.1.3); payload digests must never differ."""
    etag_matches, modified_matches, digest_matches = (
        F.col(f"validators.{name}") == F.col(f"original.validators.{name}")
        for name in ("etag", "modified", "payload_digest")
    )
    is_match = F.least(F.coalesce(etag_matches, modified_matches), digest_matches)
    outcome = (
        F.when(F.col("original").isNull(), NO_ORIGINAL)
        .when(is_match, RESOLVED)
        .when(~is_match, MISMATCH)
    )
    return outcome.otherwise(UNVALIDATED)


@staged
def _join_revisits_to_originals(records: DataFrame) -> DataFrame:
    rows = records.filter(_is_full_response() | _is_not_modified())
    rows = with_canonical_url(
        rows.select(
            "warc_type", "record_id", "url", "fetched_at", "headers", "payload_digest"
        )
    )
    is_revisit = F.col("warc_type") == "revisit"
    has_join_keys = F.expr("canonical_url IS NOT NULL AND fetched_at IS NOT NULL")
    candidate = F.struct(
        "fetched_at",
        _capture_key(),
        "record_id",
        _cache_validators().alias("validators"),
    )
    events = stored(
        rows.select(
            "canonical_url",
            "fetched_at",
            F.when(~is_revisit & has_join_keys, candidate).alias("offer"),
            F.when(
                is_revisit,
                F.struct(
                    "record_id",
                    "url",
                    "headers",
                    _cache_validators().alias("validators"),
                ),
            ).alias("ask"),
        )
    )
    # Revisits have a null ``offer``, so they sort first on timestamp ties and match only strictly earlier responses.
    sort_keys = ["canonical_url", "fetched_at", "offer.capture", "ask.record_id"]
    partition_key = F.struct(F.spark_partition_id().alias("slice"), "canonical_url")
    partitioned = stored(
        events.repartitionByRange(*sort_keys).withColumn("part", partition_key)
    )

    # The aggregate has at most one row per URL and range partition, so this window stays small.
    last_responses = partitioned.groupBy("part").agg(F.max("offer").alias("offer"))
    prior_window = (
        Window.partitionBy("part.canonical_url")
        .orderBy("part.slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = last_responses.select(
        "part", F.last("offer", ignorenulls=True).over(prior_window).alias("carried")
    )
    fill_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys[1:])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled = partitioned.withColumn(
        "offer", F.last("offer", ignorenulls=True).over(fill_window)
    ).filter("ask IS NOT NULL")
    joined = filled.join(carryover.filter("carried IS NOT NULL"), "part", "left")
    revisits = joined.selectExpr(
        "ask.*", "canonical_url", "fetched_at", "nvl(offer, carried) AS original"
    )
    return revisits.withColumn("outcome", _revisit_outcome())


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, which must have the ``warc`` reader's schema.

    A row has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``fetched_at``; the ``original_record_id`` and
    ``original_fetched_at`` of the latest strictly earlier, untruncated response with status 200; and an ``outcome``:

    - ``resolved``: a shared validator matches and none contradicts it. Only these rows include the original's
      ``payload`` and its ``headers``, updated from the revisit.
    - ``validator_mismatch``: the server confirmed a different version from the archived one.
    - ``unvalidated``: no ETag, modification date or payload digest is present in both records.
    - ``no_original``: no such response exists, or the revisit has no usable URL or timestamp.

    Timestamp ties between responses are broken deterministically. Responses are deduplicated, while each duplicate
    revisit produces a row. Null headers are treated as empty, payloads are never truncated, extra columns are ignored,
    and empty input returns no rows. ``records`` is scanned twice, so materialize it first if it is expensive.
    """
    revisits = _join_revisits_to_originals(records)
    is_resolved = F.col("outcome") == RESOLVED
    capture_keys = revisits.filter(is_resolved).select("original.capture").distinct()
    capture_keys = (
        F.broadcast(capture_keys)
        if capture_keys.count() <= MAX_BROADCAST_IDS
        else capture_keys
    )
    bodies = records.filter(_is_full_response()).select(
        _capture_key(), F.struct("payload", "headers").alias("body")
    )
    bodies = stored(
        bodies.join(capture_keys, "capture", "left_semi")
        .groupBy("capture")
        .agg(F.max("body").alias("body"))
    )
    resolved = salted_join(
        revisits.filter(is_resolved).select("*", "original.capture"),
        bodies,
        ["capture"],
    )
    rows = resolved.unionByName(revisits.filter(~is_resolved), allowMissingColumns=True)
    return rows.select(
        *("record_id", "url", "canonical_url", "fetched_at", "outcome"),
        F.col("original.record_id").alias("original_record_id"),
        F.col("original.fetched_at").alias("original_fetched_at"),
        F.when(
            is_resolved, merge_headers(F.col("body.headers"), F.col("headers"))
        ).alias("headers"),
        "body.payload",
    )
