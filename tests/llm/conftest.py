import pytest

from batchmine.llm.tables import SCHEMAS
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_DOCUMENTS


@pytest.fixture
def documents(table):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows.

    Includes extra columns whose names deliberately collide with internal column names.
    """

    def build_documents(rows):
        extra_columns_ddl = ", ".join(
            f"`{name}` string" for name in CONFLICTING_COLUMNS
        )
        full_rows = [
            (
                doc_id,
                text,
                "en",
                source[0] if source else "web",
                text and len(text) or 0,
                *CONFLICTING_COLUMNS,
            )
            for doc_id, text, *source in rows
        ]
        return table(f"{SCHEMAS['documents']}, {extra_columns_ddl}", full_rows)

    return build_documents


@pytest.fixture
def odd_documents(documents):
    return documents(EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")
