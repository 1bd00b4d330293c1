import os
from pathlib import Path
from pipeworks.plans import search
from pipeworks.sources.files import read_text_files


def test_text_files_of_a_folder_are_indexed(spark, tmp_out):
    folder = Path(tmp_out) / "kb (new)"
    (folder / "deep").mkdir(parents=True)
    texts = {"a.md": "one  two\r\n\tthree ", "deep/b c.txt": "\u00e9t\u00e9 \u3000 x", "empty.md": "", "no.MD": "x", "c.html": "x"}
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    (folder / "latin.txt").write_bytes(b"caf\xe9")
    got = {r.filename: r.text for r in read_text_files(spark, str(folder)).collect()}
    assert got == {name: texts[name] for name in ("a.md", "deep/b c.txt")}
    rows = search.index_folder(spark, str(folder), f"{tmp_out}/index")
    assert {(r.filename, r.chunk_index) for r in rows.collect()} == {("a.md", 0), ("deep/b c.txt", 0)}
    (folder / "a.md").unlink()
    rows = search.index_folder(spark, f"file://{folder}/", f"{tmp_out}/index")
    assert [r.filename for r in rows.collect()] == ["deep/b c.txt"]
