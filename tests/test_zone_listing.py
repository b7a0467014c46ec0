import os

from custodia.sources.zone import list_zone_files
from custodia.streaming.arrivals import read_arrivals, start_arrivals, zone_listing_stream


def _write(path, data=b"x"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_list_zone_files_gives_keys_relative_to_the_root(spark, workdir):
    root = f"{workdir}/zone"
    _write(f"{root}/dev/pharma/drugs/2024/01/01/000000/drugs.parquet", b"abc")
    _write(f"{root}/dev/pharma/drugs/2024/01/01/000000/notes.json", b"{}")
    _write(f"{root}/dev/pharma/drugs/2024/01/02/000000/empty.parquet", b"")
    got = {r.key: r.size_bytes for r in list_zone_files(spark, root).collect()}
    # Spark's binaryFile source does not list zero-byte files.
    assert got == {"dev/pharma/drugs/2024/01/01/000000/drugs.parquet": 3,
                   "dev/pharma/drugs/2024/01/01/000000/notes.json": 2}
    only = list_zone_files(spark, root, glob="*.parquet").collect()
    assert [r.key for r in only] == ["dev/pharma/drugs/2024/01/01/000000/drugs.parquet"]


def test_zone_file_stream_emits_new_objects_once(spark, workdir):
    root, sink, ckpt = f"{workdir}/zone", f"{workdir}/sink", f"{workdir}/ckpt"
    _write(f"{root}/dev/pharma/drugs/2024/01/01/000000/drugs.parquet")
    _write(f"{root}/tst/pharma/drugs/2024/01/01/000000/drugs.parquet")

    def run():
        start_arrivals(zone_listing_stream(spark, root, "raw"), sink, ckpt, env="dev").awaitTermination()

    run()
    _write(f"{root}/dev/insurance/claims/2024/01/02/000000/claims.parquet")
    run()
    run()
    got = sorted(r.key for r in read_arrivals(spark, sink).collect())
    assert got == ["dev/insurance/claims/2024/01/02/000000/claims.parquet",
                   "dev/pharma/drugs/2024/01/01/000000/drugs.parquet"]
