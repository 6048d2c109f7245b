"""Zip archives of rating and catalogue exports, stored one per table row.

The ``archives`` table holds (archive_id, file_name, received_at, content),
``content`` being a zip file.  An archive normally holds a single top folder
(``export/`` or ``export-old/``) with ``ratings.dat``, ``movies.dat`` and a
README.

Reading is distributed over archives: each task opens the archives of its
input partition with Python's ``zipfile`` in an Arrow-batched ``mapInArrow``
and streams every member out in chunks of whole lines, each tagged with the
number of its first line, so memory and cell sizes stay bounded however
large a member is.  Splitting chunks into lines, numbering them and parsing
them are built-in Spark expressions.  The
``content`` column is only read where it is needed, and repeat uploads are
found by a SHA-256 digest computed in the JVM, so their bytes never reach
Python twice.

An archive whose file_name and content equal those of an earlier-received
archive is a repeat upload.  The earliest upload of each (file_name, digest)
is found with one aggregate, so many copies of one archive are combined
partially before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelfit.operators.relational import MAX_BROADCAST_ROWS
from reelfit.sources.tables import read_table

ARCHIVE_COLUMNS = ("archive_id", "file_name", "received_at", "content")
MEMBER_SCHEMA = (
    "archive_id bigint, file_name string, readable boolean, member string, first_line bigint, text string"
)
# Bytes of member text read per chunk; a chunk ends at the last line feed within it.
CHUNK_BYTES = 8 * 1024 * 1024
RATING_MEMBER = "ratings.dat"
CATALOGUE_MEMBER = "movies.dat"
# A member in the archive's top folder: '<folder>/<name>'.
TOP_FOLDER_MEMBER = r"^[^/]+/{name}$"


def read_archives(spark, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archives").select(*ARCHIVE_COLUMNS)


def member_reader(chunk_bytes: int = CHUNK_BYTES):
    """Build the ``mapInArrow`` body that opens archives.

    The body emits, per member, one row per chunk of whole lines with the
    1-based number of the chunk's first line (an empty member gives one row
    with empty text).  A damaged member gives one row with null text; the other
    members of its archive are read.  An archive without members gives one marker
    row with a null member: readable is false if it cannot be opened, and true if
    it opens but holds no file.  Chunks are cut after a line feed byte, which never occurs inside
    a multi-byte UTF-8 sequence, so decoding chunk by chunk gives the same
    text as decoding the whole member.  A member is checked before any of its
    rows is emitted, so a damaged one yields only its marker.  The body is built inside this function so that Spark ships it to the executors by
    value; they need pyarrow, not this package.
    """
    import io
    import zipfile
    import zlib

    import pyarrow as pa

    schema = pa.schema(
        [
            ("archive_id", pa.int64()),
            ("file_name", pa.string()),
            ("readable", pa.bool_()),
            ("member", pa.string()),
            ("first_line", pa.int64()),
            ("text", pa.string()),
        ]
    )
    failures = (zipfile.BadZipFile, zipfile.LargeZipFile, OSError, EOFError, ValueError,
                NotImplementedError, RuntimeError)

    def is_sound(archive, info):
        """Read a member to its end, which also checks its CRC."""
        try:
            with archive.open(info) as stream:
                while stream.read(chunk_bytes):
                    pass
            return True
        except failures + (zlib.error,):
            return False

    def chunks(archive, info):
        """(first line number, text) pieces of one member, each ending after a line feed."""
        first, rest = 1, b""
        with archive.open(info) as stream:
            while block := stream.read(chunk_bytes):
                data = rest + block
                cut = data.rfind(b"\n") + 1
                piece, rest = data[:cut], data[cut:]
                if piece:
                    yield first, piece.decode("utf-8", errors="replace")
                    first += piece.count(b"\n")
        if rest or first == 1:
            yield first, rest.decode("utf-8", errors="replace")

    def batch(archive_id, name, readable, member, first, text):
        return pa.RecordBatch.from_pydict(
            {"archive_id": [archive_id], "file_name": [name], "readable": [readable],
             "member": [member], "first_line": [first], "text": [text]},
            schema=schema,
        )

    def read_one(archive_id, name, content):
        if content is None:
            yield batch(archive_id, name, False, None, None, None)
            return
        try:
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                files = [info for info in archive.infolist() if not info.is_dir()]
                if not files:
                    yield batch(archive_id, name, True, None, None, None)
                for info in files:
                    if not is_sound(archive, info):
                        yield batch(archive_id, name, True, info.filename, None, None)
                        continue
                    for first, text in chunks(archive, info):
                        yield batch(archive_id, name, True, info.filename, first, text)
        except failures:
            yield batch(archive_id, name, False, None, None, None)

    def read(batches):
        for input_batch in batches:
            ids = input_batch.column("archive_id").to_pylist()
            names = input_batch.column("file_name").to_pylist()
            contents = input_batch.column("content")
            for i, archive_id in enumerate(ids):
                # One chunk per output batch bounds memory by the chunk size.
                yield from read_one(archive_id, names[i], contents[i].as_py())

    return read


def archive_members(archives: DataFrame) -> DataFrame:
    """Member chunks of every archive: archive_id, file_name, readable, member, first_line, text.

    Each member gives one row per chunk of whole lines (at least one row), a
    damaged member one row with null text.  An archive that cannot be opened, or that holds no file, gives one row with a
    null member (readable false or true).
    """
    return archives.select("archive_id", "file_name", "content").mapInArrow(
        member_reader(), MEMBER_SCHEMA
    )


def member_lines(members: DataFrame) -> DataFrame:
    """Split member chunks at line feeds: one row per line with its 1-based line_no.

    A line's number is its chunk's first line plus its place in the chunk.
    There is no empty piece after a final line feed, and an empty member has
    no lines.  Carriage returns and byte-order marks stay in the text.
    """
    kept = [c for c in members.columns if c not in ("text", "readable", "first_line")]
    text = F.col("text")
    # Without its final line feed, a chunk splits into just its lines.
    body = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(text)
    lines = members.filter(F.col("member").isNotNull() & (text != "")).select(
        *kept, "first_line", F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")
    )
    return lines.select(*kept, (F.col("first_line") + F.col("pos")).cast("bigint").alias("line_no"), "line")


def is_top_member(member, name: str):
    """True when ``member`` is ``name`` inside the archive's top folder."""
    return member.rlike(TOP_FOLDER_MEMBER.format(name=name.replace(".", r"\.")))


def upload_flags(archives: DataFrame) -> DataFrame:
    """One row per archive: archive_id, file_name, received_at, digest, repeat_upload.

    ``digest`` is the SHA-256 of the content.  An archive is a repeat upload
    when another archive with the same file_name and content was received
    earlier (ties broken by the smaller archive_id).  Only the digest leaves
    the scan, never the content.
    """
    keyed = archives.select(
        "archive_id", "file_name", "received_at", F.sha2(F.col("content"), 256).alias("digest")
    )
    first = keyed.groupBy("file_name", "digest").agg(
        F.min(F.struct("received_at", "archive_id")).alias("__first")
    )
    joined = keyed.join(first, ["file_name", "digest"], "left")
    return joined.select(
        "archive_id", "file_name", "received_at", "digest",
        (F.col("archive_id") != F.col("__first.archive_id")).alias("repeat_upload"),
    )


def first_uploads(archives: DataFrame, flags: DataFrame, n_flags: int) -> DataFrame:
    """The archives that are not repeat uploads, content included.

    ``flags`` is :func:`upload_flags` written to storage and ``n_flags`` its
    row count; the ids of first uploads are broadcast when there are at most
    MAX_BROADCAST_ROWS of them, so the archives (and their content) are not
    shuffled; beyond that the semi-join shuffles.
    """
    keep = flags.filter(~F.col("repeat_upload")).select("archive_id")
    if n_flags <= MAX_BROADCAST_ROWS:
        keep = F.broadcast(keep)
    return archives.join(keep, "archive_id", "left_semi")
