"""Process a stream of recommendation requests with exactly-once semantics."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketlens import schemas
from marketlens.operators.requests import answer_requests
from marketlens.operators.similarity import SimilarityIndex
from marketlens.streaming.runner import AppendTable, Schedule

RESPONSE_SCHEMA = "request_id bigint, status string, n_etfs bigint, etf_tickers string, best_distance double"


class RequestProcessor:
    """Append each new request to ``received`` and its response to ``answers``.

    Requests can be redelivered at any time, so the deduplication state retains every request ID.
    """

    def __init__(self, index: SimilarityIndex, output_dir: str):
        spark = index.instruments.sparkSession
        self.index = index
        self.received = AppendTable(
            spark, f"{output_dir}/received", schemas.ETF_REQUESTS_SCHEMA
        )
        self.answers = AppendTable(spark, f"{output_dir}/answers", RESPONSE_SCHEMA)

    def start(self, requests: DataFrame, schedule: Schedule) -> StreamingQuery:
        return schedule.start(
            requests.dropDuplicates(["request_id"]), self._answer_batch
        )

    def _answer_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = self.received.append(batch_df, batch_id)
        self.answers.append(answer_requests(requests, self.index), batch_id)
