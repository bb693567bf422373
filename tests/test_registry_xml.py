"""Registry XML decoding: hand-made documents (names and numbers are made up for the tests)."""

import datetime as dt

import pyarrow as pa
import pytest

from reckon.sources.registry_xml import PARSE_BYTES_AT_ONCE, _parse_batches, parse_document, parse_registry_docs

NS = "urn:x-registry:insured-employees:1.0"

DOC = """<?xml version="1.0" encoding="{enc}"?>
<{p}export xmlns{colon}{pn}="{ns}">
  <{p}zamestnanec>
    <{p}cisloPojistence>0101010002</{p}cisloPojistence>
    <{p}jmeno>Šárka</{p}jmeno>
    <{p}prijmeni>Malá</{p}prijmeni>
    <{p}zamestnaniOd>2020-01-01</{p}zamestnaniOd>
    <{p}zamestnaniDo/>
    <{p}kodPojisteni>P</{p}kodPojisteni>
    <{p}stavy><{p}stav>A</{p}stav><{p}stav>B</{p}stav></{p}stavy>
    <{p}statniKategorie>
      <{p}statniKategorieZamestnanec>
        <{p}kod>M</{p}kod><{p}statniKategorieOd>2021-01-01</{p}statniKategorieOd>
      </{p}statniKategorieZamestnanec>
      <{p}statniKategorieZamestnanec>
        <{p}kod>D</{p}kod><{p}statniKategorieOd>2022-01-01</{p}statniKategorieOd>
        <{p}statniKategorieDo>2022-12-31</{p}statniKategorieDo>
      </{p}statniKategorieZamestnanec>
    </{p}statniKategorie>
  </{p}zamestnanec>
  <{p}skupina><{p}zamestnanec><{p}jmeno/><{p}prijmeni>Smutný</{p}prijmeni></{p}zamestnanec></{p}skupina>
</{p}export>
"""


def make(enc="UTF-8", prefix=""):
    text = DOC.format(enc=enc, ns=NS, p=f"{prefix}:" if prefix else "",
                      colon=":" if prefix else "", pn=prefix)
    return text.encode("iso-8859-2" if enc.upper() == "ISO-8859-2" else "utf-8")


EXPECTED = [
    {"record_no": 1, "cisloPojistence": "0101010002", "jmeno": "Šárka", "prijmeni": "Malá",
     "zamestnaniOd": "2020-01-01", "zamestnaniDo": None, "kodPojisteni": "P", "stav": "A",
     "statniKategorieOd": "2021-01-01", "statniKategorieDo": "2022-12-31",
     "category_from_no": 1, "category_to_no": 2, "nested": False},
    {"record_no": 2, "cisloPojistence": "", "jmeno": None, "prijmeni": "Smutný",
     "zamestnaniOd": "", "zamestnaniDo": "", "kodPojisteni": "", "stav": "",
     "statniKategorieOd": "", "statniKategorieDo": "",
     "category_from_no": None, "category_to_no": None, "nested": True},
]


@pytest.mark.parametrize("enc,prefix", [("UTF-8", ""), ("ISO-8859-2", ""), ("UTF-8", "r"),
                                        ("ISO-8859-2", "vzp")])
def test_records_in_every_form(enc, prefix):
    out = parse_document(make(enc, prefix))
    assert out["well_formed"] and out["records"] == 2 and out["nested"] == 1
    assert out["recs"] == EXPECTED
    assert out["encoding"] == enc.upper()
    assert out["prefixed"] is bool(prefix)


def test_character_references_and_untrimmed_text():
    body = (f'<?xml version="1.0" encoding="ISO-8859-2"?><export xmlns="{NS}"><zamestnanec>'
            '<jmeno> &#x17D;ofie </jmeno><prijmeni>&#352;&#237;pek</prijmeni>'
            '</zamestnanec></export>').encode("iso-8859-2")
    rec = parse_document(body)["recs"][0]
    assert rec["jmeno"] == " Žofie " and rec["prijmeni"] == "Šípek"


def test_other_namespaces_are_not_records():
    body = (f'<export xmlns="{NS}" xmlns:o="urn:other"><o:zamestnanec><jmeno>X</jmeno>'
            '</o:zamestnanec><zamestnanec><o:jmeno>Y</o:jmeno></zamestnanec></export>').encode()
    out = parse_document(body)
    assert out["records"] == 1 and out["recs"][0]["jmeno"] == ""


@pytest.mark.parametrize("body", [b"", make()[:-40], b"<export>", b"not xml"])
def test_malformed_documents_yield_no_records(body):
    out = parse_document(body)
    assert out["well_formed"] is False and out["records"] is None and out["recs"] == []
    assert out["bytes"] == len(body)
    if body == b"":
        assert out["encoding"] is None and out["prefixed"] is None


def test_spark_decoding_matches_python(spark):
    when = dt.datetime(2025, 3, 5, 6, 9)
    rows = [(1, 10, 100, when, make("ISO-8859-2", "r")), (2, 10, 100, when, b""),
            (3, 11, 100, when, make()[:-30])]
    docs = spark.createDataFrame(rows, "file_id bigint, batch_id bigint, employer_id bigint, "
                                       "received_at timestamp, body binary")
    got = {r.file_id: r for r in parse_registry_docs(docs, partitions=2).collect()}
    assert got[1].records == 2 and got[1].prefixed and got[1].encoding == "ISO-8859-2"
    assert [r.asDict() for r in got[1].recs] == EXPECTED
    assert got[2].well_formed is False and got[3].well_formed is False
    assert got[1].received_at == when


def test_records_are_handed_on_in_small_runs():
    sizes = [len(make()), 0, None, PARSE_BYTES_AT_ONCE + 1, *[PARSE_BYTES_AT_ONCE // 4] * 9]
    bodies = [make(), b"", None, *[make().ljust(size) for size in sizes[3:]]]
    ids, when = pa.array(range(len(bodies))), pa.array([dt.datetime(2025, 3, 5)] * len(bodies), pa.timestamp("us", tz="UTC"))
    batch = pa.RecordBatch.from_arrays([ids, ids, ids, when, pa.array(bodies, pa.binary())],
                                       ["file_id", "batch_id", "employer_id", "received_at", "body"])
    runs = list(_parse_batches(iter([batch])))
    assert [i for run in runs for i in run["file_id"].to_pylist()] == list(range(len(bodies)))
    assert [n for run in runs for n in run["bytes"].to_pylist()] == sizes
    assert all(len(run) == 1 or sum(n or 0 for n in run["bytes"].to_pylist()) <= PARSE_BYTES_AT_ONCE for run in runs)
    assert list(_parse_batches(iter([batch.slice(0, 0)]))) == []
