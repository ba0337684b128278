import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import CLUSTER_LIKE_CONF, pages
from tests.support import session_settings
from tickframe.llm.corpus import read_documents
from tickframe.llm.language_id import (
    UNDETERMINED_LANGUAGE,
    fit_text_model,
    identify_languages,
)
from tickframe.sources.tables import small_table

ENGLISH = "The weather is fine today, and we would like to walk with the children. " * 3
GERMAN = (
    "Das Wetter ist heute schön, und wir möchten mit den Kindern spazieren gehen. " * 3
)
FRENCH = (
    "Il fait beau aujourd'hui, et nous aimerions nous promener avec les enfants. " * 3
)
RUSSIAN = "Сегодня хорошая погода, и мы хотели бы погулять с детьми. " * 3
LABELLED_SCHEMA = "text string, lang string"

# A synthetic crawl, mostly in English, with one German host and one French domain.
CRAWL = [
    *((100 + i, f"http://site{i}.com/", f"<html lang=en>{ENGLISH}") for i in range(40)),
    *(
        (200 + i, f"http://de.wiki.org/{i}", f"<html lang=de>{GERMAN}")
        for i in range(12)
    ),
    *((300 + i, f"http://en.wiki.org/{i}", ENGLISH) for i in range(20)),
    *((400 + i, f"http://blog{i}.journal.co.uk/", FRENCH) for i in range(12)),
]
CASES = [
    ("de", "https://user@DE.wiki.org:8080/empty", "<p>2024</p>"),
    ("fr", "http://new.journal.co.uk/", ""),
    ("de", "http://unseen.at/", None),
    ("de", "http://unseen.net/", '<html class="a" xml:lang="DE-at">'),
    ("de", None, '<meta content="de" http-equiv="Content-Language">'),
    ("fr", "http://de.wiki.org/odd", f'<html lang="en">{FRENCH}'),
    ("fr", "no address", f"<script>{ENGLISH * 9}</script><!--{GERMAN * 9}-->{FRENCH}"),
    (
        "de",
        "http://long.com/",
        f"<html lang=xx>{ENGLISH * 1000}{'<' * 100_000}{GERMAN * 4000}",
    ),
    ("en", None, None),
]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (ENGLISH, "en"),
        (GERMAN, "DE"),
        (FRENCH, "fr-CA"),
        (None, "es"),
        ("text", None),
    ]
    return fit_text_model(small_table(spark, LABELLED_SCHEMA, rows))


def test_falls_back_to_weaker_signals_when_stronger_ones_are_missing(spark, model):
    assert model.languages == ["de", "en", "fr", UNDETERMINED_LANGUAGE]
    case_rows = [(i, url, html) for i, (_, url, html) in enumerate(CASES)]
    case_rows += [(None, "http://twice.com/", GERMAN)] * 2
    predictions = identify_languages(pages(spark, CRAWL + case_rows), model).collect()
    by_id = {row.page_id: row for row in predictions}
    assert [by_id[i].lang for i in range(len(CASES))] == [lang for lang, _, _ in CASES]
    assert by_id[0][3:] == ("de.wiki.org", None, None, "de")
    assert by_id[5][3:] == ("de.wiki.org", "fr", "en", "de")
    assert 1 / 3 < by_id[8].confidence < 0.9 < by_id[5].confidence <= 1
    assert (
        len(predictions) == len(CRAWL + case_rows)
        and predictions.count(by_id[None]) == 2
    )


def test_downweights_language_declared_on_every_page(spark, model):
    mislabelled_crawl = [(i, url, "<html lang=en>" + html) for i, url, html in CRAWL]
    page = (0, "http://de.wiki.org/", "<html lang=en>")
    for crawl, expected in ((CRAWL, "en"), (mislabelled_crawl, "de")):
        predictions = identify_languages(pages(spark, [*crawl, page]), model)
        assert predictions.where("page_id = 0").first().lang == expected


def test_handles_empty_training_data_and_empty_input(spark, model):
    empty_model = fit_text_model(small_table(spark, LABELLED_SCHEMA))
    assert (
        identify_languages(pages(spark, CRAWL[:1]), empty_model).first().lang
        == UNDETERMINED_LANGUAGE
    )
    assert identify_languages(pages(spark, []), model).collect() == []


def test_host_prior_improves_held_out_accuracy_on_very_short_texts(spark, sample_dir):
    docs = read_documents(spark, sample_dir)
    model = fit_text_model(docs.where("doc_id % 2 = 0"))
    is_short = F.col("doc_id") % 4 == 1
    held_out = docs.where("doc_id % 2 = 1").select(
        F.col("doc_id").alias("page_id"),
        F.format_string(
            "http://h%d-%d.com/", F.hash("lang"), F.col("doc_id") % 3
        ).alias("url"),
        F.when(is_short, F.left("text", F.lit(3)))
        .otherwise(F.col("text"))
        .alias("html"),
        F.col("lang").alias("truth"),
        is_short.alias("short"),
    )
    predictions = (
        identify_languages(held_out, model).join(held_out, "page_id").toPandas()
    )
    accuracy = (
        predictions[["lang", "text_lang"]]
        .eq(predictions.truth, axis=0)
        .groupby(predictions.short)
        .mean()
    )
    assert accuracy.text_lang[False] > 0.98 and accuracy.lang[False] > 0.99
    assert accuracy.lang[True] > 0.97 > accuracy.text_lang[True]


def test_decodes_html_entities_and_marks_unknown_script_undetermined(spark):
    escaped = RUSSIAN.encode("ascii", "xmlcharrefreplace").decode()
    crawl = [
        (0, "http://a.ru/", f"<html lang=ru>{RUSSIAN}"),
        (1, None, f"we would like {escaped}"),
    ]
    crawl = pages(
        spark, [*crawl, (2, None, f"{ENGLISH} &#{'9' * 5000}; &#xD800; &nothing; &")]
    )
    for text, code, expected_lang in (
        (GERMAN, "de", UNDETERMINED_LANGUAGE),
        (RUSSIAN, "ru", "ru"),
    ):
        training_rows = [(ENGLISH * 100, "en"), (text * 100, code)]
        text_model = fit_text_model(small_table(spark, LABELLED_SCHEMA, training_rows))
        predictions = sorted(identify_languages(crawl, text_model).collect())
        assert [row.lang for row in predictions] == [expected_lang, expected_lang, "en"]


def test_posteriors_match_bayes_rule_and_ties_resolve_to_first_language(spark):
    training_rows = [(ENGLISH, "en"), (ENGLISH, "aa"), (GERMAN, "de")]
    model = fit_text_model(small_table(spark, LABELLED_SCHEMA, training_rows))
    hosts = ["a.x.org", "a.x.org", "b.x.org", "y.org", "z.net", "z.net"]
    texts = ["we", "", "ist", "die", "t", "the"]
    declared = [None, "de", "de", None, "de", None]
    markup = [f"<html lang={code or ''}>{text}" for code, text in zip(declared, texts)]
    crawl = [
        (i, f"http://{host}/", html)
        for i, (host, html) in enumerate(zip(hosts, markup))
    ]
    with session_settings(spark, CLUSTER_LIKE_CONF):
        predictions = sorted(identify_languages(pages(spark, crawl), model).collect())

    def normalize(weights):
        return weights / weights.sum(-1, keepdims=True)

    texts_df = small_table(spark, "text string", list(zip(texts)))
    likelihoods = np.exp(
        [row[0] for row in texts_df.select(model.log_likelihoods("text")).collect()]
    )
    soft_counts = normalize(likelihoods) * np.array([[text != ""] for text in texts])
    declaration_counts = 5 * normalize(1 + 29 * np.eye(4))
    declaration_counts[:, 1] += soft_counts[[code == "de" for code in declared]].sum(0)
    for page_id, host in enumerate(hosts):
        suffix_masks = [
            [other.split(".")[-n:] == host.split(".")[-n:] for other in hosts]
            for n in (1, 2, 9)
        ]
        totals = [
            *(soft_counts[mask].sum(0) for mask in suffix_masks),
            soft_counts[page_id],
        ]
        prior = soft_counts.sum(0) + 5 / 4
        for parent_counts, child_counts in zip(totals, totals[1:]):
            prior = parent_counts - child_counts + 5 * normalize(prior)
        declaration_likelihoods = (
            normalize(declaration_counts)[:, 1] if declared[page_id] else 1
        )
        posterior = normalize(
            likelihoods[page_id] * declaration_likelihoods * prior
        ).round(9)
        assert predictions[page_id].lang == model.languages[posterior.argmax()]
        assert predictions[page_id].confidence == pytest.approx(posterior.max())
    assert predictions[-1].lang == "aa"
