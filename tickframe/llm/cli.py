"""Run one corpus operator from a Parquet table, or from web archives, into a new folder.

Jobs that write documents keep the input's columns, so they can follow each other in any order.
"""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickframe.errors import MissingInputError, OccupiedOutputError
from tickframe.llm import (
    conversations,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    packing,
    personal_data,
    quality,
    revisits,
    simhash,
    spelling,
    suffix_dedup,
    token_counts,
)
from tickframe.llm.corpus import configure_text_batch_sizes
from tickframe.llm.tokens import Encoder
from tickframe.session import build_session
from tickframe.sources.folders import exists, join_path, require_path, scratch_scope
from tickframe.sources.tables import materialize


def filter_quality(docs: DataFrame, options: Namespace) -> None:
    """Keep the documents that the weighed votes of the quality rules accept."""
    quality.drop_low_quality(docs, min_quality=options.min_quality).write.parquet(
        options.output
    )


def drop_copies(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each group whose texts differ only in the case of A to Z."""
    exact_dedup.drop_exact_duplicates(docs).write.parquet(options.output)


def drop_near_copies(docs: DataFrame, options: Namespace) -> None:
    """Keep one document of each class of nearly equal texts."""
    settings = near_dedup.NearSettings(options.similarity, sketches=options.sketches)
    near_dedup.drop_near_duplicates(docs, settings).write.parquet(options.output)


def link_near_copies(docs: DataFrame, options: Namespace) -> None:
    """List pairs of nearly equal documents that together connect each class."""
    settings = near_dedup.NearSettings(options.similarity, sketches=options.sketches)
    near_dedup.near_duplicate_links(docs, settings).write.parquet(options.output)


def drop_passages(docs: DataFrame, options: Namespace) -> None:
    """Cut out of each document the passages that one with a smaller id has too."""
    suffix_dedup.drop_repeated_passages(docs, options.min_bytes).write.parquet(
        options.output
    )


def mask(docs: DataFrame, options: Namespace) -> None:
    """Mask e-mail and IP addresses and card and phone numbers, disguised or not."""
    personal_data.mask_pii(docs).write.parquet(options.output)


def identify_languages(pages: DataFrame, options: Namespace) -> None:
    """Tell each page's language from its text, its markup and its address."""
    require_path(pages.sparkSession, options.labelled, "the labelled texts")
    model = language_id.fit_text_model(
        pages.sparkSession.read.parquet(options.labelled)
    )
    language_id.identify_languages(pages, model).write.parquet(options.output)


def archive(pages: DataFrame, options: Namespace) -> None:
    """Write pages as WARC files that store each payload once."""
    revisits.write_deduplicated(
        revisits.pages_to_captures(pages, datetime.now(UTC)), options.output
    )


def rewrite_archives(captures: DataFrame, options: Namespace) -> None:
    """Deduplicate the responses and revisits of WARC files, and list revisits with no response."""
    captures = materialize(captures, "captures", "zstd")
    resolved = captures.filter("payload IS NOT NULL")
    revisits.write_deduplicated(resolved, join_path(options.output, "archives"))
    unresolved = captures.filter("payload IS NULL").drop("payload")
    unresolved.write.parquet(join_path(options.output, "unresolved_revisits"))


def count_tokens(docs: DataFrame, options: Namespace) -> None:
    """Write the histogram of encoded lengths, and what each context limit would cut off."""
    histogram = token_counts.length_histogram(docs, options.tokenizer)
    histogram.write.parquet(join_path(options.output, "histogram"))
    totals = token_counts.truncation_stats(histogram, options.limits)
    totals.write.parquet(join_path(options.output, "context_limits"))


def mix(docs: DataFrame, options: Namespace) -> None:
    """Cut or repeat each source until it has its share of the words or tokens."""
    encoder = (
        Encoder(docs.sparkSession, options.tokenizer)
        if options.unit == "tokens"
        else None
    )
    mixed = mixing.mix_sources(
        docs,
        dict(options.weights),
        options.share,
        options.max_epochs,
        options.seed,
        encoder,
    )
    mixed.write.parquet(options.output)


def pack(docs: DataFrame, options: Namespace) -> None:
    """Encode documents into training sequences that each mirror the mix of sources."""
    pieces = packing.pack_mixture(
        docs,
        None,
        options.length,
        options.end_id,
        options.tokenizer,
        options.seed,
        options.grain,
    )
    packing.assemble_sequences(pieces, options.length, options.end_id).write.parquet(
        options.output
    )


def fingerprint(docs: DataFrame, options: Namespace) -> None:
    """Write each document's SimHash, with its class and links within a Hamming radius."""
    simhash.fingerprint_documents(docs, options.radius).write.parquet(options.output)


def group_spellings(docs: DataFrame, options: Namespace) -> None:
    """Write each frequent word with the far more frequent spelling that it belongs to."""
    limits = options.min_length, options.min_count, options.min_ratio
    words = spelling.extract_words(docs, options.letters)
    spelling.group_spelling_variants(words, *limits).write.parquet(options.output)


def repair_conversations(turns: DataFrame, options: Namespace) -> None:
    """Make roles alternate with the cheapest edits, and write the turns and a report."""
    segments = conversations.repair_conversations(turns)
    conversations.get_repaired_turns(segments).write.parquet(
        join_path(options.output, "turns")
    )
    conversations.build_repair_report(segments).write.parquet(
        join_path(options.output, "report")
    )


def source_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _read_table(spark: SparkSession, path: str) -> DataFrame:
    require_path(spark, path, "the input table")
    return spark.read.parquet(path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tickframe.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        job: Callable[[DataFrame, Namespace], None],
        source: str = "Parquet table with doc_id and text",
        read: Callable[[SparkSession, str], DataFrame] = _read_table,
    ):
        name = job.__name__.replace("_", "-")
        command = commands.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.add_argument("--input", required=True, help=source)
        command.add_argument(
            "--output", required=True, help="folder that does not exist yet"
        )
        command.set_defaults(job=job, read=read)
        return command.add_argument

    add(filter_quality)(
        "--min-quality", type=float, default=0.5, help="least probability to keep"
    )
    add(drop_copies)
    near = near_dedup.NearSettings()
    for option in map(add, (drop_near_copies, link_near_copies)):
        option(
            "--similarity",
            type=float,
            default=near.similarity,
            help="least for a near copy",
        )
        option(
            "--sketches",
            type=int,
            default=near.sketches,
            help="a lower similarity needs more",
        )
    option = add(drop_passages)
    option(
        "--min-bytes",
        type=int,
        default=suffix_dedup.MIN_BYTES,
        help="shortest passage to cut",
    )
    add(mask)
    option = add(identify_languages, "Parquet table with page_id, url and html")
    option(
        "--labelled",
        required=True,
        help="Parquet table with text and lang to learn from",
    )
    add(archive, "Parquet table with page_id, url and html")
    add(
        rewrite_archives, "folder of *.warc and *.warc.gz files", revisits.read_captures
    )
    option = add(fingerprint)
    option(
        "--radius",
        type=int,
        default=simhash.RADIUS,
        help="most differing bits of a link",
    )
    option = add(group_spellings)
    option("--letters", default=spelling.WORD_PATTERN, help="pattern of a word")
    option("--min-length", type=int, default=spelling.MIN_LENGTH, help="shortest word")
    option(
        "--min-count", type=int, default=spelling.MIN_COUNT, help="fewest occurrences"
    )
    option(
        "--min-ratio",
        type=float,
        default=spelling.MIN_RATIO,
        help="a form's lead in count",
    )
    add(repair_conversations, "Parquet table with conv_id, turn, role and text")

    counting = add(count_tokens, "Parquet table with text")
    counting(
        "--limits",
        type=int,
        nargs="+",
        default=[1024, 4096, 32768],
        help="context limits",
    )
    mixed = add(mix, "Parquet table with doc_id, text and source")
    mixed(
        "--weights",
        type=source_weight,
        nargs="+",
        required=True,
        metavar="SOURCE=WEIGHT",
    )
    mixed(
        "--unit",
        choices=["tokens", "words"],
        default="tokens",
        help="what the budgets count",
    )
    mixed(
        "--share",
        type=float,
        default=1.0,
        help="size of the mix over that of the input",
    )
    mixed(
        "--max-epochs",
        type=int,
        default=mixing.MAX_EPOCHS,
        help="most uses of a document",
    )
    packed = add(pack, "Parquet table with doc_id, text and source")
    packed(
        "--length",
        type=int,
        default=packing.SEQUENCE_LENGTH,
        help="tokens in a sequence",
    )
    packed(
        "--end-id",
        type=int,
        default=0,
        help="id that ends a document and pads a sequence",
    )
    packed(
        "--grain", type=int, default=1, help="fewest tokens in a row from one source"
    )
    for option in (counting, mixed, packed):
        option(
            "--tokenizer",
            help="tokenizer.json; by default byte_bpe_50k.json in TOKENIZER_DIR",
        )
    for option in (mixed, packed):
        option("--seed", type=int, default=0, help="chooses the order of the documents")
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run the job that the arguments name. A missing input or a taken output ends with status 1."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = spark or build_session()
    configure_text_batch_sizes(spark)
    try:
        if exists(spark, options.output):
            raise OccupiedOutputError(
                f"Will not write to {options.output}: it already exists."
            )
        with scratch_scope(spark, "corpus-job"):
            options.job(options.read(spark, options.input), options)
    except (MissingInputError, OccupiedOutputError) as error:
        parser.exit(1, f"{error}\n")
