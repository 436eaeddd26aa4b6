"""Run a corpus query over a data folder."""

import argparse

from sondeline.llm import queries
from sondeline.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_main_texts,
        queries.near_duplicate_classes,
        queries.leaked_secrets,
        queries.length_bucket_batches,
        queries.warc_round_trip,
        queries.target_likeness,
        queries.personal_data_spans,
        queries.benchmark_leaks,
        queries.document_languages,
        queries.embedding_duplicates,
    )
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sondeline.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--data", required=True, help="folder of tables named <name>.parquet"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(), args.data)
    if args.save is None:
        result.show()
    else:
        result.write.parquet(args.save)


if __name__ == "__main__":
    main()
