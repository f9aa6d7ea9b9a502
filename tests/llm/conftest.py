import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents made up for the tests: nulls, empty and long texts, ties, repeated rows."""
    notice = "Licensed under the MIT License. Apache License, Version 2.0; CC BY-NC."
    keys = "password = 'hunter2hunter2' AKIAABCDEFGHIJKL012 deadbeefdeadbeefdeadbeefdeadbeef secret: token: abcdefgh1"
    texts = [None, "", " \n ", "one", "\n\n", "Élan VITAL ünd mehr\r\nMenu \n" + notice, keys + " \U0001f600 " + keys,
             "tail\n", "a b c d", "word " * 40_000, "under the mit under the mit license"]
    texts += [f"menu\nline {n} of its own\n MENU\t" for n in range(12)]
    rows = [(n, t, None if n % 5 == 0 else "en", None if n % 4 == 0 else f"s{n % 4}", None) for n, t in enumerate(texts)]
    rows += [(None, "no id\nmenu", None, None, None)] * 2 + [rows[3], rows[5], rows[5], rows[6]]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.fixture(scope="session")
def folder_of(spark, tmp_path_factory):
    """Write tables as a folder of Parquet files that the jobs can read."""

    def write(**tables):
        folder = tmp_path_factory.mktemp("tables")
        for name, table in tables.items():
            table.write.parquet(f"{folder}/{name}.parquet")
        return str(folder)

    return write


@pytest.fixture(scope="session", params=["odd rows", "documents", "odd documents", "no rows"])
def corpus(request, spark, sf001, odd_dir, odd_documents, no_documents, folder_of):
    """A folder with `documents`, once for each kind of table."""
    if request.param == "documents":
        return sf001
    if request.param == "odd documents":
        return odd_dir
    return folder_of(documents=odd_documents if request.param == "odd rows" else no_documents)


@pytest.fixture(scope="session")
def texts(spark, corpus):
    """The rows of the corpus as (doc_id, text, source), with null texts as empty ones."""
    rows = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text", "source").collect()
    return [(r[0], r[1] or "", r[2]) for r in rows]
