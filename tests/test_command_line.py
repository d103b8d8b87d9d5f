"""The command line offers every job, those that store their result included."""

from payrisk.__main__ import jobs, main


def test_list_prints_every_job(capsys):
    assert main(["list"]) == 0
    assert capsys.readouterr().out.split() == sorted(jobs())
