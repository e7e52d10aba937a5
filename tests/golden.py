"""A small hand-checkable scoring example, written as raw files.

Every record is made up for the tests.  The rows sit on both sides of the size rule
(more than 100 bytes) and the support rule (at least 100 events), and the expected
shares can be worked out by hand.
"""

import json

from trendscope.sources.tables import Inputs

REPOS = [
    {"repo_name": "o/js", "language": [{"name": "CSS", "bytes": "900"}, {"name": "JavaScript", "bytes": "5000"}]},
    {"repo_name": "o/js2", "language": [{"name": "JavaScript", "bytes": "200"}]},
    {"repo_name": "o/py", "language": {"name": "Python", "bytes": "101"}},
    {"repo_name": "o/tie", "language": [{"name": "Java", "bytes": "500"}, {"name": "Scala", "bytes": "500"},
                                         {"name": "C", "bytes": "500"}]},
    {"repo_name": "o/tiny", "language": [{"name": "Go", "bytes": "100"}]},
    {"repo_name": "o/empty", "language": []},
    {"repo_name": "o/css", "language": [{"name": "CSS", "bytes": "7000"}]},
    {"repo_name": "o/coffee", "language": [{"name": "CoffeeScript", "bytes": "300"}]},
]

# created_at, repo, type, copies
EVENTS = [
    ("2015-01-15T10:00:00Z", "o/js", "PushEvent", 250),
    ("2015-03-31T23:59:59Z", "o/js2", "PushEvent", 50),
    ("2015-02-01T00:00:00Z", "o/py", "PushEvent", 100),
    ("2015-02-01T00:00:00Z", "o/tie", "PushEvent", 99),
    ("2015-02-01T00:00:00Z", "o/css", "PushEvent", 400),
    ("2015-02-01T00:00:00Z", "o/tiny", "PushEvent", 150),
    ("2015-02-01T00:00:00Z", "o/unknown", "PushEvent", 150),
    ("2015-02-01T00:00:00Z", "o/js", "ForkEvent", 150),
    ("2015-02-02T00:00:00Z", "o/js", "PullRequestEvent", 100),
    ("2015-02-02T00:00:00Z", "o/tie", "PullRequestEvent", 300),
    ("2015-02-03T00:00:00Z", "o/py", "IssuesEvent", 100),
    ("2015-02-04T00:00:00Z", "o/js", "WatchEvent", 100),
    ("2015-02-04T00:00:00Z", "o/coffee", "WatchEvent", 100),
    ("2015-04-01T00:00:00Z", "o/py", "PushEvent", 120),
]

POSTS = """<?xml version="1.0" encoding="utf-8"?>
<posts>
  <row Id="1" CreationDate="2014-12-31T23:59:59.999" Tags="&lt;java&gt;" />
  <row Id="2" CreationDate="2015-01-10T08:00:00.000" Tags="&lt;JavaScript&gt;&lt;javascript&gt;&lt;reactjs&gt;" />
  <row Id="3" CreationDate="2015-03-01T08:00:00.000" Tags="&lt;python&gt;&lt;pandas&gt;" />
  <row Id="4" CreationDate="2015-04-30T23:59:59.999" Tags="&lt;javascript&gt;&lt;jquery&gt;" />
  <row Id="5" CreationDate="2015-02-02T08:00:00.000" Tags="&lt;vb.net&gt;&lt;coffeescript&gt;" />
  <row Id="6" CreationDate="2015-02-03T08:00:00.000" />
  <row Id="7" CreationDate="2015-05-01T00:00:00.000" Tags="&lt;c#&gt;&lt;vue.js&gt;" />
</posts>
"""

# A part of the scoring catalog, as (tag, kind, name).
CATALOG = [
    ("javascript", "language", "JavaScript"), ("python", "language", "Python"),
    ("java", "language", "Java"), ("go", "language", "Go"), ("c", "language", "C"),
    ("scala", "language", "Scala"), ("coffeeccript", "language", "CoffeeScript"),
    ("vb.net", "language", "Visual Basic"), ("c#", "language", "C#"),
    ("reactjs", "technology", "React.js"), ("jquery", "technology", "jQuery"),
    ("vue.js", "technology", "Vue.js"),
]

EXPECTED = {
    ("Tech", "20151"): {"React.js": 50, "jQuery": 50},
    ("Tech", "20152"): {"Vue.js": 100},
    ("NumPost", "20151"): {"JavaScript": 50, "Python": 25, "Visual Basic": 25},
    ("NumPost", "20152"): {"C#": 100},
    ("NumPush", "20151"): {"JavaScript": 75, "Python": 25},
    ("NumPush", "20152"): {"Python": 100},
    ("NumPR", "20151"): {"Java": 75, "JavaScript": 25},
    ("NumIssue", "20151"): {"Python": 100},
    ("NumStar", "20151"): {"CoffeeScript": 50, "JavaScript": 50},
    ("LangCombined", "20151"): {"Python": 127.44, "JavaScript": 123.17, "Java": 87.75,
                                "Visual Basic": 23.4, "CoffeeScript": 5},
}


def write_files(folder: str) -> dict:
    paths = {"repos": f"{folder}/repos.json", "events": f"{folder}/events.txt", "posts": f"{folder}/Posts.xml"}
    with open(paths["repos"], "w") as f:
        for r in REPOS:
            f.write(json.dumps(r) + "\n")
    with open(paths["events"], "w") as f:
        n = 0
        for created, repo, kind, copies in EVENTS:
            for _ in range(copies):
                n += 1
                f.write(f"{n},{created},{repo},{kind}\n")
    with open(paths["posts"], "w") as f:
        f.write(POSTS)
    return paths


def golden_inputs(spark, folder: str) -> Inputs:
    paths = write_files(folder)
    return Inputs(
        event_lines=spark.read.text(paths["events"]).withColumnRenamed("value", "line"),
        repo_langs=spark.read.schema("repo_name STRING, language STRING").json(paths["repos"]),
        post_lines=spark.read.text(paths["posts"]).withColumnRenamed("value", "line"),
        tag_catalog=spark.createDataFrame(CATALOG, "tag string, kind string, name string"),
    )
