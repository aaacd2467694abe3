import random
import re
from difflib import SequenceMatcher

import pytest

from patentloom.llm.license_templates import NOTICES, Template
from patentloom.llm.licenses import scan_licenses
from patentloom.llm.queries import license_mentions
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted,
    lower_ascii,
    generate_text,
)

LICENSE_PHRASES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
MIT_NOTICE = next(template.text for template in NOTICES if template.label == "mit")
MIT_CONDITIONS = """
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
"""
MIT_DISCLAIMER = """
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
BSD_CLAUSES = """
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.
"""


def expected_mentions(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    candidates = [
        (i, LICENSE_PHRASES.get(tuple(words[i : i + n])))
        for n in (2, 3)
        for i in range(len(words) - n + 1)
    ]
    starts = [i for i, label in candidates if label]
    labels = {label for _, label in candidates if label}
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
    )


def test_finds_all_base_phrases_at_correct_offsets(spark, corpus, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT license mit LICENSE, mit_license",
        "general general public license public license general public",
        "mit\u00a0license mit licenses MİT license",
        f"{generate_text(0, 80_000)} Apache\n\nLicense",
        *(template.text for template in NOTICES),
        *(row.text for row in corpus.texts().collect()),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    results = collect_sorted(license_mentions(spark, tmp_path))
    assert [row[1:6] for row in results] == [expected_mentions(text) for text in texts]
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in results
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in results)
    assert {"cc-by-nc", "all-rights-reserved"} <= {row.labels for row in results}


def test_adjacent_diagonals_merge_into_one_verified_span(spark):
    words = re.findall(r"\w+", MIT_NOTICE)
    n = len(words)
    variants = [
        words,
        [*words[:15], "three", "more", "words", *words[15:30], *words[32:]],
        words * 2,
        words[: n // 2],
        [*words[n // 2 :], *words[: n // 2]],
        [*words[: n // 2], generate_text(1, 40), *words[n // 2 :]],
    ]
    docs_df = documents(
        spark,
        [
            " ".join([generate_text(0, 10), *variant, generate_text(2, 10)])
            for variant in variants
        ],
    )
    spans = [
        [(s.start, s.stop, s.label, s.score) for s in row.licenses]
        for row in collect_sorted(scan_licenses(docs_df))
    ]
    assert spans == [
        [(10, 10 + n, "mit", 1.0)],
        [(10, 11 + n, "mit", pytest.approx((n - 2) / (n + 1)))],
        [(10, 10 + n, "mit", 1.0), (10 + n, 10 + 2 * n, "mit", 1.0)],
        [],
        [],
        [],
    ]


def test_identifies_license_from_later_paragraphs_alone(spark):
    public_domain_text = MIT_DISCLAIMER.replace("OR COPYRIGHT HOLDERS", "")
    # The URL is a placeholder for this test.
    unrelated_text = "For more information, please refer to <https://help.example/>"
    docs_df = documents(
        spark,
        [
            MIT_CONDITIONS,
            MIT_DISCLAIMER,
            BSD_CLAUSES,
            public_domain_text,
            unrelated_text,
        ],
    )
    labels = [
        [span.label for span in row.licenses]
        for row in collect_sorted(scan_licenses(docs_df))
    ]
    assert labels == [["mit"], ["mit"], ["bsd", "bsd"], ["unlicense"], []]


def test_single_span_covers_full_notice(spark):
    grant_suffix = "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    notice = f"{MIT_NOTICE}, {grant_suffix}{MIT_CONDITIONS}{MIT_DISCLAIMER}"
    spans = (
        scan_licenses(
            documents(
                spark, [f"{generate_text(0, 10)} {notice} {generate_text(1, 10)}"]
            )
        )
        .first()
        .licenses
    )
    assert (10, 10 + len(re.findall(r"\w+", notice)), 1.0) in [
        (span.start, span.stop, span.score) for span in spans
    ]
    assert {span.label for span in spans} == {"mit"}


def test_score_includes_words_between_offsetting_insertion_and_deletion(spark):
    words = re.findall(r"\w+", MIT_DISCLAIMER)
    edited_text = " ".join([*words[:10], "2.", *words[10:65], *words[66:]])
    [span] = scan_licenses(documents(spark, [edited_text])).first().licenses
    assert (span.start, span.stop, span.label, span.score) == (
        0,
        len(words),
        "mit",
        pytest.approx(1 - 1 / len(words)),
    )


def test_handles_single_word_and_empty_templates(spark):
    docs_df = documents(spark, ["under the WTFPL, the wtfpl"])
    spans = (
        scan_licenses(docs_df, [Template("blank", " - "), Template("wtfpl", "WTFPL")])
        .first()
        .licenses
    )
    assert [(span.start, span.label) for span in spans] == [(2, "wtfpl"), (4, "wtfpl")]
    assert scan_licenses(docs_df, []).first().licenses == []


def test_merged_spans_match_full_alignment(spark):
    rng = random.Random(0)
    notice = [f"w{i}" for i in range(80)]
    texts = []
    expected = []
    for seed in range(40):
        words = notice.copy()
        for i in sorted(rng.sample(range(8, 72, 8), 3), reverse=True):
            words[i : i + rng.randrange(4)] = ["edit"] * rng.randrange(4)
        words = [*generate_text(seed, seed).split(), *words, "end"]
        *blocks, _ = SequenceMatcher(
            None, words, notice, autojunk=False
        ).get_matching_blocks()
        start = blocks[0].a
        stop = blocks[-1].a + blocks[-1].size
        texts.append(" ".join(words))
        expected.append(
            [
                (
                    start,
                    stop,
                    sum(block.size for block in blocks)
                    / max(len(notice), stop - start),
                )
            ]
        )
    results = collect_sorted(
        scan_licenses(documents(spark, texts), [Template("own", " ".join(notice), 0.5)])
    )
    assert [
        [(span.start, span.stop, span.score) for span in row.licenses]
        for row in results
    ] == expected


def test_first_exclusive_template_wins_tie(spark):
    templates = [
        Template(label, f"you may use this work {label}", 0.5, exclusive=True)
        for label in ("now", "later")
    ]
    [row] = scan_licenses(
        documents(spark, ["You may use this work."]), templates
    ).collect()
    assert [span.label for span in row.licenses] == ["now"]
