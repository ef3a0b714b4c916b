"""Line deduplication with a log-template tree (He et al., ICWS 2017).

Each line is routed through a fixed-depth tree, first by token count and then by its leading tokens. Within a
leaf, fields that vary between lines become wildcards, so `Posted by ann on 3 May` and `Posted by bo on 17 May`
share a template. Lines whose template recurs in enough documents are dropped.

A log parser compares each line with the earlier lines in its leaf, which is order-dependent and requires the
whole leaf in one process. Here a leaf is represented by its token counts per position. The counts can be summed
across tasks, so a leaf can hold any fraction of the corpus and line order does not matter.

In a large corpus most prose shares a leaf with other lines, so exploding to one row per token would be too
expensive. Leaves that fit in a batch are counted within a partition, and only larger leaves shuffle their tokens.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postkin.llm.buffers import (
    BATCH_BYTES,
    GOLDEN_RATIO_64,
    Texts,
    counts_to_offsets,
    run_start_mask,
    is_space,
    mix64,
    ranges,
    iter_text_batches,
    align_batches_to_groups,
    in_byte_range,
)
from postkin.llm.corpus import (
    KEY_TYPE,
    select_keyed_rows,
    select_keyed_texts,
    count_and_maybe_broadcast,
    clean_text,
)
from postkin.llm.staging import Scratch, stage_table
from postkin.operators.groups import collect_ordered_list
from postkin.operators.joins import lookup_join

WILDCARD = "<*>"
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches a sentence-ending word. Words with an uppercase letter are excluded because they may be names.
_SENTENCE_END_PATTERN = r"(?:^| )[^\p{Lu} ]*[.!?…。！？][\p{Pe}\p{Pf}\"']?(?: |$)"


@dataclass(frozen=True)
class RecurringLines:
    """The recurring templates and matching lines that a `TemplateTree` found in a corpus.

    `templates` has `template_id`, `template` and `n_docs`; `lines` has `key`, a zero-based `line_no` and `template_id`.
    """

    templates: DataFrame
    lines: DataFrame

    def report(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_lines`, `n_dropped` and the remaining `text` per row. Null text counts as one empty line."""
        return self._drop_lines(docs).select(
            "row.doc_id", "n_lines", "n_dropped", "text"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Remove the recurring lines from the corpus. No row is dropped, and rows without such lines are unchanged."""
        row = F.col("row").withField(
            "text", F.expr("if(n_dropped = 0, row.text, text)")
        )
        return self._drop_lines(docs).select(row.alias("row")).select("row.*")

    def _drop_lines(self, docs: DataFrame) -> DataFrame:
        dropped_lines = self.lines.groupBy("key").agg(
            F.collect_set("line_no").alias("dropped")
        )
        rows = lookup_join(select_keyed_rows(docs), dropped_lines, ["key"], "left")
        line_cols = {
            "lines": F.split(clean_text("row.text"), "\n"),
            "dropped": F.expr("coalesce(dropped, array())"),
        }
        remaining_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), line_no -> lines[line_no])"
        count_exprs = [
            "bigint(size(lines)) AS n_lines",
            "bigint(size(dropped)) AS n_dropped",
        ]
        return rows.withColumns(line_cols).selectExpr(
            "row", *count_exprs, f"array_join({remaining_expr}, '\\n') AS text"
        )


@dataclass(frozen=True)
class TemplateTree:
    """Finds lines whose template occurs in at least `min_docs` documents. Repeated rows count as one document.

    Lines are split on line feeds and tokens on ASCII whitespace. Blank lines are always kept, and tokens with a
    digit are always wildcards. A token's support is the number of lines in its leaf with that token at the same
    position. The top `similarity` fraction of a line's tokens by support, and at least `min_constants` of them,
    are constants. Any other token is variable if its support is at most half the lowest support among those.

    In a short line such as `Photo by Ann Lee`, `min_constants` prevents that rule from applying, so a position is
    also variable if the leaf has at least `min_values` distinct tokens there. Short sentences that only share a
    prefix are prose, so they are not counted or generalized this way, nor are lines with no constant leading token.

    Deduplicate whole documents first, because every line of a text with `min_docs` copies counts as recurring.
    Leaves whose distinct lines exceed `leaf_bytes` are aggregated across tasks, which does not affect the result.
    """

    min_docs: int = 10
    leading_tokens: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_values: int = 10
    leaf_bytes: int = 4 * BATCH_BYTES

    def __post_init__(self) -> None:
        if not (
            0 < self.similarity <= 1 and self.min_docs > 0 and self.leading_tokens >= 0
        ):
            raise ValueError(
                "expected 0 < similarity <= 1, min_docs > 0 and leading_tokens >= 0"
            )

    def parse(self, docs: DataFrame) -> RecurringLines:
        """Find the recurring lines. A first pass prunes leaves with fewer than `min_docs` lines, which cannot recur."""
        schema = f"key {KEY_TYPE}, line_no int, leaf bigint, text binary"
        routed = select_keyed_texts(docs).mapInArrow(self._route, schema)
        leaves = select_keyed_texts(docs).mapInArrow(self._leaves, "leaf bigint")
        with Scratch(docs.sparkSession) as scratch:
            frequent_leaves = scratch.table(
                leaves.groupBy("leaf")
                .count()
                .filter(F.col("count") >= self.min_docs)
                .select("leaf")
            )
            candidate_lines = lookup_join(
                routed, count_and_maybe_broadcast(frequent_leaves), ["leaf"], "semi"
            )
            lines = scratch.table(
                candidate_lines.withColumn("digest", F.xxhash64("text"))
            )
            distinct_lines = scratch.table(
                lines.groupBy("leaf", "digest", "text").agg(F.count("*").alias("n"))
            )
            templates = scratch.table(self._generalise(distinct_lines, scratch))

            with_template_ids = lookup_join(
                lines, templates.drop("template"), ["leaf", "digest"]
            )
            parsed = scratch.table(
                with_template_ids.select("key", "line_no", "template_id")
            )
            doc_counts = parsed.groupBy("template_id").agg(
                F.count_distinct("key").alias("n_docs")
            )
            distinct_templates = templates.select("template_id", "template").distinct()
            recurring = stage_table(
                distinct_templates.join(
                    doc_counts.filter(F.col("n_docs") >= self.min_docs), "template_id"
                )
            )
            return RecurringLines(
                recurring,
                stage_table(lookup_join(parsed, recurring, ["template_id"], "semi")),
            )

    def _leaves(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Return only the leaf of each line. Spark cannot prune a Python UDF's output columns, so they are pruned here."""
        return (lines.select(["leaf"]) for lines in self._route(batches))

    def _route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each non-blank line with its `leaf`, a hash of its path through the tree."""
        for batch, texts in iter_text_batches(batches):
            tokens, lines = texts.words(), texts.lines()
            token_offsets = np.searchsorted(tokens.starts, lines.starts)
            n_tokens = np.searchsorted(tokens.starts, lines.ends) - token_offsets
            digit_positions = np.flatnonzero(in_byte_range(texts.data, "0", "9"))
            leaves = mix64(n_tokens.astype(np.uint64))
            for level in range(self.leading_tokens):
                active = np.flatnonzero(n_tokens > level)
                starts = tokens.starts[token_offsets[active] + level]
                ends = tokens.ends[token_offsets[active] + level]
                is_constant = np.searchsorted(
                    digit_positions, starts
                ) == np.searchsorted(digit_positions, ends)
                leaves[active] = mix64(
                    leaves[active] * GOLDEN_RATIO_64
                    + texts.hashes(starts, ends) * is_constant
                )
            text_indices = lines.owners()
            newlines = np.flatnonzero(texts.data == ord("\n"))
            line_numbers = np.searchsorted(newlines, lines.starts) - np.searchsorted(
                newlines, texts.bounds[text_indices]
            )
            columns = {
                "key": batch["key"].take(text_indices),
                "line_no": line_numbers.astype(np.int32),
                "leaf": leaves.view(np.int64),
                "text": Texts(
                    np.delete(texts.data, newlines),
                    counts_to_offsets(lines.ends - lines.starts),
                ).to_arrow(),
            }
            yield pa.record_batch(columns).filter(n_tokens > 0)

    def _generalise(self, lines: DataFrame, scratch: Scratch) -> DataFrame:
        """Return `template` and `template_id` for lines that may recur, given distinct lines and their counts `n`."""
        leaf_sizes = lines.groupBy("leaf").agg(F.sum(F.length("text")).alias("size"))
        large_leaves = count_and_maybe_broadcast(
            scratch.table(
                leaf_sizes.filter(F.col("size") > self.leaf_bytes).select("leaf")
            )
        )
        small_leaf_lines = (
            lookup_join(lines, large_leaves, ["leaf"], "anti")
            .repartition("leaf")
            .sortWithinPartitions("leaf")
        )
        templates = small_leaf_lines.mapInArrow(
            self._word_whole_leaves, "leaf bigint, digest bigint, template string"
        )
        templates = templates.unionByName(
            self._word_crowded_leaves(
                lookup_join(lines, large_leaves, ["leaf"], "semi")
            )
        )
        return self._open_short_lines(scratch.table(templates)).withColumn(
            "template_id", F.xxhash64("template")
        )

    def _word_whole_leaves(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Build templates in memory from lines sorted by leaf, skipping lines with a constant too rare to recur."""
        for batch, _ in align_batches_to_groups(
            (batch for batch, _ in iter_text_batches(batches)), "leaf"
        ):
            texts = Texts.of(batch["text"])
            spans = texts.words()
            n_tokens = spans.counts()
            line_idx = spans.owners()
            position = ranges(0, n_tokens)
            raw_tokens = Texts(
                texts.data[~is_space(texts.data)],
                counts_to_offsets(spans.ends - spans.starts),
            )
            tokens = _mask_digit_tokens(raw_tokens.to_arrow().cast(pa.string()))
            codes = tokens.indices.to_numpy()

            leaf_start = np.maximum.accumulate(
                spans.bounds[:-1] * run_start_mask(batch["leaf"].to_numpy())
            )
            _, group_ids = np.unique(
                (leaf_start[line_idx] + position) * len(tokens.dictionary) + codes,
                return_inverse=True,
            )
            support = np.bincount(group_ids, batch["n"].to_numpy()[line_idx]).astype(
                np.int64
            )[group_ids]
            n_similar = np.ceil(n_tokens * self.similarity).astype(np.int64)
            n_constants = np.minimum(
                np.maximum(n_similar, self.min_constants), n_tokens
            )
            sort_offset = line_idx * (support.max() + 1)
            min_support = (np.sort(sort_offset + support) - sort_offset)[
                spans.bounds[1:] - n_constants
            ]
            is_constant = (2 * support > min_support[line_idx]) & (
                codes != tokens.dictionary.index(WILDCARD).as_py()
            )

            # Short templates may still gain wildcards, and those with a leading wildcard may also occur in another leaf.
            has_rare_constant = np.logical_or.reduceat(
                is_constant & (support < self.min_docs), spans.bounds[:-1]
            )
            has_leading_wildcard = np.logical_or.reduceat(
                ~is_constant & (position < self.leading_tokens), spans.bounds[:-1]
            )
            may_recur = (
                ~has_rare_constant
                | has_leading_wildcard
                | (n_similar < self.min_constants)
            )
            words = pc.if_else(
                is_constant[may_recur[line_idx]],
                tokens.dictionary.take(codes[may_recur[line_idx]]),
                WILDCARD,
            )
            templates = pc.binary_join(
                pa.ListArray.from_arrays(
                    counts_to_offsets(n_tokens[may_recur]).astype(np.int32), words
                ),
                " ",
            )
            yield batch.select(["leaf", "digest"]).filter(may_recur).append_column(
                "template", templates
            )

    def _word_crowded_leaves(self, lines: DataFrame) -> DataFrame:
        """Build the `template` of each line in a large leaf, aggregating token counts across tasks."""
        token_array = F.regexp_extract_all(
            F.col("text").cast("string"), F.lit(_TOKEN_PATTERN), 0
        )
        raw_tokens = lines.select(
            "leaf", "digest", "n", F.posexplode(token_array).alias("position", "token")
        )
        tokens = raw_tokens.withColumn(
            "token",
            F.when(F.col("token").rlike("[0-9]"), WILDCARD).otherwise(F.col("token")),
        )
        join_keys = ["leaf", "position", "token"]
        with_support = lookup_join(
            tokens,
            tokens.groupBy(*join_keys).agg(F.sum("n").alias("support")),
            join_keys,
        )

        n_tokens = F.count("*")
        n_constants = F.least(
            F.greatest(F.ceil(n_tokens * self.similarity), F.lit(self.min_constants)),
            n_tokens,
        )
        min_support = F.element_at(
            F.sort_array(F.collect_list("support"), asc=False), n_constants.cast("int")
        )
        fields = collect_ordered_list(F.struct("token", "support"), "position")
        per_line = with_support.groupBy("leaf", "digest").agg(
            fields.alias("fields"), min_support.alias("weakest")
        )
        template_tokens = F.zip_with(
            "fields",
            F.array_repeat("weakest", F.size("fields")),
            lambda token, min_support: F.when(
                2 * token["support"] > min_support, token["token"]
            ).otherwise(WILDCARD),
        )
        return per_line.select(
            "leaf", "digest", F.array_join(template_tokens, " ").alias("template")
        )

    def _open_short_lines(self, lines: DataFrame) -> DataFrame:
        """Replace a leaf's high-cardinality positions with wildcards in short templates. This never splits a template."""
        tokens = F.split("template", " ")
        is_short = F.ceil(F.size(tokens) * self.similarity) < self.min_constants
        has_leading_constant = F.exists(
            F.slice(tokens, 1, self.leading_tokens), lambda token: token != WILDCARD
        )
        is_eligible = F.when(
            is_short & has_leading_constant,
            ~F.col("template").rlike(_SENTENCE_END_PATTERN),
        ).otherwise(False)
        fields = lines.filter(is_eligible).select(
            "leaf", F.posexplode(tokens).alias("position", "token")
        )
        high_cardinality = (
            fields.distinct()
            .groupBy("leaf", "position")
            .count()
            .filter(F.col("count") >= self.min_values)
        )
        wildcard_positions = high_cardinality.groupBy("leaf").agg(
            F.collect_set("position").alias("open")
        )
        masked = F.transform(
            tokens,
            lambda token, pos: F.when(
                F.array_contains("open", pos), WILDCARD
            ).otherwise(token),
        )
        template = F.when(is_eligible, F.array_join(masked, " ")).otherwise(
            F.col("template")
        )
        return lookup_join(lines, wildcard_positions, ["leaf"], "left").select(
            "leaf", "digest", template.alias("template")
        )


def _mask_digit_tokens(tokens: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode the tokens, replacing any that contain a digit with the wildcard."""
    encoded = tokens.dictionary_encode()
    masked = pc.if_else(
        pc.match_substring_regex(encoded.dictionary, "[0-9]"),
        WILDCARD,
        encoded.dictionary,
    )
    return masked.dictionary_encode().take(encoded.indices)
