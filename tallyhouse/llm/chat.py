"""Reconstruct conversations from a chat service's event log and render them as training text with a loss mask.

An event has ``conv_id``, the ``turn`` and ``message_id`` of its message, ``seq``, ``kind``, ``role`` and ``text``:

- ``start`` creates the message with its initial text, and ``delta`` appends to it.
- ``edit`` replaces its text, and ``regenerate`` restarts it.
- ``delete`` removes it until it is started, edited or regenerated again.
"""

import operator
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind_once, prefix_scan, sanitize_text
from tallyhouse.llm.ranking import with_rank
from tallyhouse.operators.joins import list_join
from tallyhouse.operators.relational import count_by_keys
from tallyhouse.sources.files import stored

RESET_EVENT_TYPES = ("start", "edit", "regenerate", "delete")
PART_KEYS = ("conv_id", "part")
PAGE_KEYS = (*PART_KEYS, "page")
MESSAGE_KEYS = (*PART_KEYS, "turn", "message_id")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that formats a turn as ``opening``, the role, ``body``, the text, ``closing`` and a newline.

    Roles and texts are escaped by doubling every backslash and inserting one after the ``<`` of each marker and
    ``reserved`` string. This prevents a message from injecting a turn and is always reversible.
    """

    opening: str = "<turn>"
    body: str = "<text>"
    closing: str = "</turn>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self) -> None:
        all_tags_valid = all(
            re.fullmatch(r"<[^<>\\]+>", token) for token in self._controls
        )
        if not all_tags_valid or len({self.opening, self.body, self.closing}) < 3:
            raise ValueError("the markers must be different strings of the form <name>")

    def escape(self, text: Column) -> Column:
        """Escape backslashes and control tokens in the text."""
        tag_pattern = "|".join(re.escape(token[1:]) for token in self._controls)
        return F.regexp_replace(text, rf"\\|<(?={tag_pattern})", r"$0\\")

    def unescape(self, text: Column) -> Column:
        """Restore text that was escaped with :meth:`escape`."""
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation into the ``role`` and ``text`` of each turn."""

        def parse_turn(turn: Column) -> Column:
            role = F.substring_index(turn, self.body, 1)
            text = F.substring_index(
                F.substring_index(turn, self.body, -1), self.closing, 1
            )
            return F.struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return F.transform(
            F.filter(F.split(formatted, re.escape(self.opening)), lambda _, i: i > 0),
            parse_turn,
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """Extract the unescaped text covered by each span of a loss mask."""
        return F.transform(
            spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening, self.body, self.closing, *self.reserved


def format_conversations(
    events: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    loss_role: str = "assistant",
    part_turns: int = 256,
    page_messages: int = 4096,
) -> DataFrame:
    """Replay events and render the final messages as ``conv_id``, ``part``, ``page``, ``formatted``, ``loss_spans``.

    The spans (``start`` and ``end`` in code points, end exclusive) cover exactly the texts of ``loss_role``. Turns
    0 to ``part_turns - 1`` form part 0, and a part's first ``page_messages`` messages form its page 0. A longer
    conversation spans multiple rows; concatenating them in part and page order gives its full text. This spreads a very
    large conversation over many tasks, even if its messages share one turn. The log is scanned twice and shuffled
    once; only parts with more than ``page_messages`` events need a third scan and distributed ranking.

    Messages are ordered by turn and then message id, and events by ``seq`` and then kind, role and text. Nulls sort
    last, and null turns form the null part. Duplicate events count once, and events with a null or unknown kind are
    ignored. Null roles and texts become empty, and a null ``conv_id`` is one conversation. Other columns are not read.
    """
    part = F.expr(f"(turn - pmod(turn, {part_turns})) div {part_turns}").alias("part")
    event_log = events.select(
        "conv_id",
        part,
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        sanitize_text("text").alias("text"),
    )
    event_log = event_log.filter(F.col("kind").isin("delta", *RESET_EVENT_TYPES))

    def render_single_page_parts(df: DataFrame) -> DataFrame:
        return _render_pages(
            _reconstruct_messages(df.repartition(*PART_KEYS)).withColumn(
                "page", F.expr("0L")
            ),
            template,
            loss_role,
        )

    skewed_keys = stored(
        count_by_keys(event_log, *PART_KEYS)
        .filter(F.col("copies") > page_messages)
        .select(_part_key()),
        "crowded-parts",
    )
    if skewed_keys.isEmpty():
        return render_single_page_parts(event_log)
    regular_events, skewed_events = (
        list_join(event_log.select("*", _part_key()), skewed_keys, "key", how).drop(
            "key"
        )
        for how in ("anti", "semi")
    )
    return render_single_page_parts(regular_events).union(
        _render_pages(
            _assign_pages(_reconstruct_messages(skewed_events), page_messages),
            template,
            loss_role,
        )
    )


def _part_key() -> Column:
    """Build a non-null join key so that equi-joins retain rows with a null ``conv_id`` or ``part``."""
    return F.to_json(F.struct(*PART_KEYS)).alias("key")


def _assign_pages(messages: DataFrame, page_messages: int) -> DataFrame:
    """Add ``page``. Range partitions are materialized because Spark may sample different bounds on recomputation."""
    sort_order = [F.asc_nulls_last(name) for name in ("turn", "message_id")]
    partitioned = messages.select("*", _part_key()).repartitionByRange(
        "key", *sort_order
    )
    partitioned = stored(
        partitioned.withColumn("lane", F.spark_partition_id()), "crowded-messages"
    )
    ranked = with_rank(
        partitioned, count_by_keys(partitioned, "key", "lane"), ["key"], sort_order
    )
    return ranked.withColumn("page", F.expr(f"rank div {page_messages}"))


def _render_pages(
    messages: DataFrame, template: ChatTemplate, loss_role: str
) -> DataFrame:
    prefix = F.concat(
        F.lit(template.opening),
        template.escape(sanitize_text("role")),
        F.lit(template.body),
    )
    suffix = template.closing + "\n"
    turn = F.struct(
        *(key for name in ("turn", "message_id") for key in (F.isnull(name), name)),
        prefix.alias("head"),
        template.escape(F.col("text")).alias("text"),
        F.col("role").eqNullSafe(loss_role).alias("is_trained"),
    )
    pages = messages.groupBy(*PAGE_KEYS).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    formatted = F.array_join(
        F.transform(
            "turns", lambda turn: F.concat(turn.head, turn.text, F.lit(suffix))
        ),
        "",
    )
    return pages.select(
        *PAGE_KEYS,
        formatted.alias("formatted"),
        _loss_spans(F.col("turns"), len(suffix)).alias("loss_spans"),
    )


def _reconstruct_messages(events: DataFrame) -> DataFrame:
    """Rebuild each message from its latest reset and later deltas, using the last non-null role of all its events."""
    is_delta = F.col("kind") == "delta"
    event_window = Window.partitionBy(*MESSAGE_KEYS).orderBy(
        F.asc_nulls_last("seq"), is_delta, "kind", "role", "text"
    )
    unbounded_window = event_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_events = events.withColumns(
        {
            "step": F.row_number().over(event_window),
            "first_copy": F.rank().over(event_window),
        }
    )
    annotated_events = ranked_events.withColumns(
        {
            "restart": F.max(F.when(~is_delta, F.col("first_copy")).otherwise(0)).over(
                unbounded_window
            ),
            "last_role": F.last("role", ignorenulls=True).over(unbounded_window),
        }
    )
    active_events = annotated_events.filter(
        (F.col("step") == F.col("first_copy")) & (F.col("step") >= F.col("restart"))
    )
    messages = active_events.groupBy(*MESSAGE_KEYS).agg(
        F.first("last_role").alias("role"),
        F.array_join(
            F.sort_array(F.collect_list(F.struct("step", "text")))["text"], ""
        ).alias("text"),
        F.max(F.col("kind") == "delete").alias("is_deleted"),
    )
    return messages.filter("not is_deleted")


def _loss_spans(turns: Column, suffix_length: int) -> Column:
    def build_span(turn: Column, turn_end: Column) -> Column:
        return bind_once(
            turn_end - suffix_length,
            lambda end: F.when(
                turn.is_trained,
                F.struct((end - F.length(turn.text)).alias("start"), end.alias("end")),
            ),
        )

    turn_lengths = F.transform(
        turns, lambda turn: F.length(turn.head) + F.length(turn.text) + suffix_length
    )
    return F.filter(
        F.zip_with(turns, prefix_scan(turn_lengths, operator.add), build_span),
        lambda span: span.isNotNull(),
    )
