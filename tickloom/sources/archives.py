"""Daily ZIP archives: fetch, land, open, decode.

Archives cannot be split, so the unit of parallelism is one archive per task.
The functions that run on executors are built inside factories and import only
the standard library and pandas, so workers need nothing of this package on
their path. Decoded lines leave the Python worker in bounded Arrow batches, and
everything after them runs on the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.config import RUN_COL
from tickloom.schemas import CSV_LINES

BATCH_LINES = 65536

_ARCHIVE_NAME = r"Daily_[0-9]{4}_[0-9]{2}_[0-9]{2}\.zip"


def archive_file_name(path_col: str = "path"):
    """The Daily_yyyy_MM_dd.zip name a path ends in (empty if it ends in none)."""
    return F.regexp_extract(F.col(path_col), _ARCHIVE_NAME + "$", 0)


def _unzip_lines_fn(encoding: str, batch_lines: int):
    def unzip(batches):
        import io
        import re
        import zipfile
        from datetime import date

        import pandas as pd

        name_re = re.compile(r"Daily_([0-9]{4})_([0-9]{2})_([0-9]{2})\.zip")

        def emit(run_date, first_seq, chunk):
            return pd.DataFrame(
                {
                    "run_date": [run_date] * len(chunk),
                    "seq": range(first_seq, first_seq + len(chunk)),
                    "line": chunk,
                }
            )

        for pdf in batches:
            for path, content in zip(pdf["path"], pdf["content"]):
                name = str(path).rsplit("/", 1)[-1]
                m = name_re.fullmatch(name)
                if m is None:
                    raise ValueError(f"archive name is not Daily_yyyy_MM_dd.zip: {path}")
                run_date = date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
                member = name[: -len(".zip")] + ".csv"
                try:
                    zf = zipfile.ZipFile(io.BytesIO(content))
                except zipfile.BadZipFile as e:
                    raise ValueError(f"not a ZIP archive: {path}") from e
                if member not in zf.namelist():
                    raise ValueError(f"archive {path} has no member {member}")
                # Decode as a stream: universal newlines split at CRLF, LF or CR and
                # return each line with its own ending, which is then cut off.
                text = io.TextIOWrapper(zf.open(member), encoding=encoding, errors="strict", newline="")
                chunk, seq = [], 1
                for line in text:
                    if line.endswith("\r\n"):
                        line = line[:-2]
                    elif line.endswith(("\n", "\r")):
                        line = line[:-1]
                    chunk.append(line)
                    if len(chunk) == batch_lines:
                        yield emit(run_date, seq, chunk)
                        seq += len(chunk)
                        chunk = []
                if chunk:
                    yield emit(run_date, seq, chunk)

    return unzip


def unzip_archives(archives: DataFrame, encoding: str = "big5", batch_lines: int = BATCH_LINES) -> DataFrame:
    """Lines of each archive's CSV member named like the archive: run_date, seq (from 1), line.

    The member is decoded strictly (Big5 by default: a second byte 0x5C stays
    inside its character) and split at CRLF, LF or CR; a final line end starts no
    further line. Other members are ignored. A non-ZIP archive, a missing member
    or undecodable bytes fail the job.
    """
    # Archives often arrive in one partition: deal them out before they are opened.
    n = archives.sparkSession.sparkContext.defaultParallelism
    return archives.select("path", "content").repartition(n).mapInPandas(_unzip_lines_fn(encoding, batch_lines), CSV_LINES)


def _fetch_fn(base_url: str, landing_dir: str, on_missing: str, extract: bool):
    def fetch(batches):
        import io
        import urllib.error
        import urllib.request
        import uuid
        import zipfile

        import pandas as pd
        import pyarrow.fs as pafs

        uri = landing_dir
        if uri.startswith("file:") and not uri.startswith("file://"):
            uri = "file://" + uri[len("file:") :]
        landing_fs, landing_root = pafs.FileSystem.from_uri(uri)
        landing_root = landing_root.rstrip("/")
        landing_fs.create_dir(landing_root, recursive=True)

        def land(name: str, data: bytes) -> str:
            # Under a hidden name until it is complete, so that no reader takes half a file.
            target = f"{landing_root}/{name}"
            folder, _, base = target.rpartition("/")
            if "/" in name:
                landing_fs.create_dir(folder, recursive=True)
            partial = f"{folder}/.{base}.{uuid.uuid4().hex}"
            with landing_fs.open_output_stream(partial) as out:
                out.write(data)
            landing_fs.move(partial, target)
            return target

        for pdf in batches:
            for run_date, name in zip(pdf["run_date"], pdf["archive_name"]):
                url = base_url.rstrip("/") + "/" + name
                try:
                    with urllib.request.urlopen(url, timeout=300) as resp:
                        status = getattr(resp, "status", None)
                        if status is not None and status != 200:
                            raise RuntimeError(f"fetching {url} returned status {status}")
                        data = resp.read()
                except urllib.error.HTTPError as e:
                    if e.code == 404 and on_missing == "skip":
                        continue
                    raise
                except urllib.error.URLError as e:
                    if isinstance(e.reason, FileNotFoundError) and on_missing == "skip":
                        continue
                    raise
                path = land(name, data)
                row = {"run_date": run_date, "archive_name": name, "path": path, "content": data}
                if extract:
                    try:
                        zf = zipfile.ZipFile(io.BytesIO(data))
                    except zipfile.BadZipFile as e:
                        raise ValueError(f"not a ZIP archive: {url}") from e
                    member = name[: -len(".zip")] + ".csv"
                    names = zf.namelist()
                    if member not in names:
                        raise ValueError(f"archive {url} has no member {member}")
                    for n in names:
                        # Members keep their folders, and none can leave the landing folder.
                        parts = [p for p in n.split("/") if p not in ("", ".", "..")]
                        if parts and not n.endswith("/"):
                            land("/".join(parts), zf.read(n))
                    row["csv_name"] = member
                    row["csv_bytes"] = zf.read(member)
                # One archive at a time leaves the task.
                yield pd.DataFrame([row])

    return fetch


def _spread(manifest: DataFrame) -> DataFrame:
    # One fetch per task where possible: an explicit partition count, which
    # adaptive execution leaves as it is, spread by run date.
    n = manifest.sparkSession.sparkContext.defaultParallelism
    return manifest.select(RUN_COL, "archive_name").repartition(n, RUN_COL)


def fetch_archives(manifest: DataFrame, base_url: str, landing_dir: str, on_missing: str = "error") -> DataFrame:
    """Fetch base_url + archive_name for each run date, in parallel, and land the bytes.

    Returns run_date, path (where the bytes were landed) and content, exactly as
    served. A missing file fails the job unless on_missing='skip'; any other bad
    response fails it. landing_dir must be reachable from every executor (a
    shared mount or a store URI such as hdfs://).
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    schema = "run_date date, archive_name string, path string, content binary"
    return _spread(manifest).mapInPandas(_fetch_fn(base_url, landing_dir, on_missing, False), schema).select(
        RUN_COL, "path", "content"
    )


def download_archives(manifest: DataFrame, base_url: str, landing_dir: str, on_missing: str = "error") -> DataFrame:
    """Fetch and land each run's archive, extract all its members next to it, return the CSV member.

    Returns run_date, archive_name, csv_name and csv_bytes (the member's bytes as
    stored, undecoded). A non-ZIP file or a missing member fails the job.
    """
    if on_missing not in ("error", "skip"):
        raise ValueError("on_missing must be 'error' or 'skip'")
    schema = (
        "run_date date, archive_name string, path string, content binary, csv_name string, csv_bytes binary"
    )
    return _spread(manifest).mapInPandas(_fetch_fn(base_url, landing_dir, on_missing, True), schema).select(
        RUN_COL, "archive_name", "csv_name", "csv_bytes"
    )
