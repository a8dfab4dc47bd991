import random
import re
from collections import Counter

import pytest

from comove.errors import SetupError
from comove.llm.license_templates import NAME_TEMPLATES, NOTICE_TEMPLATES, Template
from comove.llm.licenses import ScanRules, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, ascii_lower, documents, generate_text

(BSD,) = (template.text for template in NOTICE_TEMPLATES if template.label == "bsd")


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_license_mentions(text):
    words = reference_tokenize(text)
    names = {
        template.label: reference_tokenize(template.text) for template in NAME_TEMPLATES
    }
    candidates = ((start, label) for start in range(len(words)) for label in names)
    return len(words), tuple(
        (start, label)
        for start, label in candidates
        if words[start : start + len(names[label])] == names[label]
    )


def test_license_names_match_only_consecutive_tokens(spark):
    parts = "MIT mit Apache general Public License LICENSE licenses é 2 _ - \n . \u00a0".split(
        " "
    )
    random_texts = [
        " ".join(random.Random(seed).choices(parts, k=60)) for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "mit",
        "license",
        "MIT_license;mit-LICENSE",
        f"{generate_text(0, 200_000)} MIT License",
        *random_texts,
    ]
    rows = [
        *enumerate(texts),
        (10, texts[10]),
        (10, "apache license"),
        (None, "a General\nPublic License"),
    ]
    scan_results = scan_licenses(documents(spark, rows)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            tuple((match.start, match.label) for match in row.matches if match.is_name),
        )
        for row in scan_results
    ]
    assert Counter(actual) == Counter(
        (doc_id, *find_license_mentions(text)) for doc_id, text in rows
    )


def test_edited_notice_matches_across_adjacent_diagonals(spark):
    # Synthetic corruptions of a real license notice.
    words = reference_tokenize(BSD)
    with_insertions = [
        *words[:6],
        "extra",
        *words[6:11],
        "also",
        *words[11:16],
        "more",
        *words[16:],
    ]
    cases = {
        "verbatim": (words, [(5, 5 + len(words), 1.0)]),
        "no diagonal has enough votes": (with_insertions, [(5, 8 + len(words), 1.0)]),
        "a word dropped": (
            words[:9] + words[10:],
            [(5, 4 + len(words), pytest.approx(1 - 1 / len(words)))],
        ),
        "twice": (
            words * 2,
            [(5, 5 + len(words), 1.0), (5 + len(words), 5 + 2 * len(words), 1.0)],
        ),
        "only half": (words[:11], []),
        "reversed": (words[::-1], []),
    }
    rows = [
        (
            doc_id,
            f"{generate_text(0, 5)} {' '.join(notice_words)} {generate_text(1, 5)}",
        )
        for doc_id, (notice_words, _) in enumerate(cases.values())
    ]
    matches_by_doc = {
        row.doc_id: row.matches
        for row in scan_licenses(documents(spark, rows)).collect()
    }
    for doc_id, (case, (_, expected_spans)) in enumerate(cases.items()):
        assert [tuple(match) for match in matches_by_doc[doc_id]] == [
            ("bsd", False, *span) for span in expected_spans
        ], case


def test_every_template_matches_its_own_text(spark):
    scan_results = scan_licenses(
        documents(spark, enumerate(template.text for template in NOTICE_TEMPLATES))
    ).collect()
    assert all(
        NOTICE_TEMPLATES[row.doc_id].label in {match.label for match in row.matches}
        for row in scan_results
    )


def test_template_without_words_raises_setup_error(spark):
    with pytest.raises(SetupError):
        scan_licenses(documents(spark, []), ScanRules([Template("none", "...")]))
