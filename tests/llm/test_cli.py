import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_external_warc_record, generate_text
from tickframe.llm.cli import main
from tickframe.llm.warc_files import read_records


@pytest.fixture
def store(tmp_path):
    return lambda name, **columns: pq.write_table(pa.table(columns), tmp_path / name)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a stored table and return its output directory, named after the job."""

    def run_job(job: str, table: str, *options: str):
        main(
            [
                job,
                f"--input={tmp_path / table}",
                f"--output={tmp_path / job}",
                *options,
            ],
            spark,
        )
        return tmp_path / job

    return run_job


def test_jobs_chain_from_raw_documents_to_sequences(store, run):
    shared_text = generate_text(0, 30)
    unique_text = f"Then {generate_text(1, 90)}"
    # The spam text and email address are synthetic.
    texts = [
        "buy now " * 50,
        shared_text,
        shared_text,
        f"{unique_text} Ask jo.li [at] example.org\n{shared_text}",
    ]
    store("raw", doc_id=range(4), text=texts, source=["a", "a", "a", "b"])
    run("filter-quality", "raw")
    run("drop-copies", "filter-quality")
    run("drop-passages", "drop-copies")
    masked = pq.read_table(run("mask", "drop-passages")).sort_by("doc_id").to_pydict()
    assert masked["doc_id"] == [2, 3] and masked["text"] == [
        shared_text,
        f"{unique_text} Ask [EMAIL]\n",
    ]

    mixed = pq.read_table(run("mix", "mask", "--weights", "a=1", "b=1"))
    counts_dir = run("count-tokens", "mix", "--limits", "1")
    (totals,) = pq.read_table(counts_dir / "context_limits").to_pylist()
    assert totals["tokens_kept"] == len(mixed) > 2
    sequences = pq.read_table(run("pack", "mix", "--length", "64")).to_pydict()
    assert sum(sequences["n_tokens"]) == totals["tokens_kept"] + totals[
        "tokens_cut"
    ] + len(mixed)
    assert {len(ids) for ids in sequences["ids"]} == {64 * 4}


def test_links_near_duplicates(store, run):
    store(
        "raw",
        doc_id=range(3),
        text=[
            generate_text(0, 90),
            generate_text(1, 90),
            f"{generate_text(0, 90)} Read on.",
        ],
    )
    links = pq.read_table(run("link-near-copies", "raw"))
    assert links.to_pylist() == [{"low_id": 0, "high_id": 2}]


def test_identifies_languages_and_archives_pages(spark, store, run, tmp_path):
    english = "the weather is fine this morning " * 5
    german = "das Wetter ist heute schön " * 5
    store("known", text=[english, german], lang=["en", "de"])
    urls = [f"https://example.org/{page}" for page in range(3)]
    store("pages", page_id=range(3), url=urls, html=[english, german, german])
    languages_dir = run(
        "identify-languages", "pages", "--labelled", str(tmp_path / "known")
    )
    assert pq.read_table(languages_dir).sort_by("page_id")["lang"].to_pylist() == [
        "en",
        "de",
        "de",
    ]
    records = read_records(spark, str(run("archive", "pages"))).collect()
    assert sorted(row.fields["warc-type"] for row in records) == [
        "response",
        "response",
        "revisit",
    ]


def test_rewrites_archives_and_reports_unresolved_revisits(spark, run, tmp_path):
    http_header = b"HTTP/1.1 200 OK\r\n\r\n"
    body = generate_text(0, 50).encode()
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "old.warc").write_bytes(
        make_external_warc_record("response", 1, http_header + body, "A")
        + make_external_warc_record("response", 2, http_header + body, "A")
        + make_external_warc_record("revisit", 3, http_header, "A")
        + make_external_warc_record("revisit", 4, http_header, "B")
    )
    output_dir = run("rewrite-archives", "crawl")
    records = read_records(spark, str(output_dir / "archives")).collect()
    payloads = {row.fields["warc-target-uri"][-1]: row.payload for row in records}
    assert payloads == {"1": body, "2": b"", "3": b""}
    unresolved = pq.read_table(output_dir / "unresolved_revisits")
    assert unresolved["url"].to_pylist() == ["http://example.org/4"]


def test_writes_fingerprints_spelling_groups_and_repaired_conversations(store, run):
    store("docs", doc_id=[1, 2, 3], text=["colour " * 10, "Colour! " * 10, "colourr"])
    fingerprints = pq.read_table(run("fingerprint", "docs")).sort_by("doc_id")
    assert fingerprints["class_id"].to_pylist() == [1, 1, 3]
    words = pq.read_table(run("group-spellings", "docs", "--min-count", "1"))
    assert words["root"].to_pylist() == ["colour"] * 2
    # Synthetic conversation.
    store(
        "chats",
        conv_id=["c", "c"],
        turn=[0, 1],
        role=["user"] * 2,
        text=["Hi?", "Hello."],
    )
    turns = pq.read_table(run("repair-conversations", "chats") / "turns").sort_by(
        "turn"
    )
    assert turns["role"].to_pylist() == ["user", "assistant"]


def test_exits_with_error_on_missing_input_or_existing_output(store, run, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("drop-near-copies", "absent")
    assert "Cannot find the input table" in capsys.readouterr().err
    store("mask", doc_id=[1], text=["kept as it is"])
    with pytest.raises(SystemExit, match="1"):
        run("mask", "mask")
    assert "already exists" in capsys.readouterr().err
