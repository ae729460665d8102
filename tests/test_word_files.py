"""Words of a mixed folder, read by the format of each file."""

from eddy.plans.word_files import folder_word_totals


def test_each_format_and_its_rejects(spark, tmp_path):
    files = {
        "a.txt": "the cat\r\n  the \n\n", "b.txt": "dog", "c.csv": 'the,2,1\r\nno,x,1\n"q",3,4\nthe,4\n , \na;1;2\n,1,1\nlong,1,1,1\n',
        "d.json": '{"word":"the","count":"5","x":1,"x":2}\n{"word":"the"}\n{"word":"cat","count":1} {}\nplain\n', "e.log": "the the"}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    rows = {r["word"]: tuple(r)[1:] for r in folder_word_totals(spark, str(tmp_path), f"{tmp_path}/rejects").collect()}
    assert rows == {"the": (2, 2, 5, 9), "cat\r": (1, 0, 0, 1), "": (2, 0, 0, 2), "dog": (1, 0, 0, 1), '"q"': (0, 3, 0, 3)}
    rejects = {k: {r[0] for r in spark.read.text(f"{tmp_path}/rejects/{k}").collect()} for k in ("csv", "json")}
    assert rejects == {"csv": {"no,x,1", "the,4", " , ", "a;1;2", ",1,1", "long,1,1,1"},
                       "json": {'{"word":"the"}', '{"word":"cat","count":1} {}', "plain"}}
    assert folder_word_totals(spark, f"{tmp_path}/nothing", f"{tmp_path}/none").count() == 0
