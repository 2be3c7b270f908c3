"""Splitting CSV bodies into records, on bodies made up for the tests."""

from bizgleaner.functions.csv_records import file_records, split_records


def test_quoted_commas_quotes_and_line_breaks():
    body = 'a,b,c\n"x, y","say ""hi""","line1\nline2"\n'
    assert split_records(body) == [(["a", "b", "c"], True), (["x, y", 'say "hi"', "line1\nline2"], True)]


def test_crlf_and_blank_lines():
    body = "a,b\r\n1,2\r\n\r\n3,\n"
    assert split_records(body) == [(["a", "b"], True), (["1", "2"], True), (["3", ""], True)]


def test_unterminated_last_record_is_reported():
    header, rows = file_records('a,b\n1,2\n3,"cut off\n')
    assert header == ["a", "b"]
    assert rows == [(0, ["1", "2"], None), (1, ["3", "cut off\n"], "unterminated")]


def test_too_many_fields_short_records_and_empty_fields():
    header, rows = file_records("a,b,c\n1,2,3,x\n4\n,,\n")
    assert rows[0][2] == "too_many_fields"
    assert rows[1] == (1, ["4", None, None], None)
    assert rows[2] == (2, [None, None, None], None)


def test_repeated_header_names_are_kept_apart():
    header, _ = file_records("a,a,b\n1,2,3\n")
    assert header == ["a", "a.1", "b"]


def test_empty_body():
    assert file_records("") == ([], [])
    assert file_records("\n") == ([], [])
