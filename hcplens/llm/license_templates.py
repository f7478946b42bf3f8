"""Names and standard notices of common public licenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Maps each license name or identifying phrase to its label.
NAMES = {
    "MIT License": "mit",
    "Apache License": "apache",
    "General Public License": "gpl",
    "Lesser General Public License": "lgpl",
    "Affero General Public License": "agpl",
    "Mozilla Public License": "mpl",
    "Eclipse Public License": "epl",
    "BSD License": "bsd",
    "ISC License": "isc",
    "Creative Commons": "cc",
    "CC BY 4.0": "cc-by",
    "CC BY-SA": "cc-by-sa",
    "CC BY-NC": "cc-by-nc",
    "CC BY-ND": "cc-by-nd",
    "CC0 1.0": "cc0",
    "All rights reserved": "proprietary",
}

# Opening text of each license's standard notice, keyed by label.
NOTICES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the
        terms of the GNU General Public License as published by the Free Software Foundation,
        either version 3 of the License, or (at your option) any later version.""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
        If a copy of the MPL was not distributed with this file, You can obtain one at""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone
        is free to copy, modify, publish, use, compile, sell, or distribute this software""",
}


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in names and notices with columns ``template``, ``label`` and ``text``."""
    templates = [(name, label, name) for name, label in NAMES.items()]
    templates += [
        (f"{label} notice", label, notice) for label, notice in NOTICES.items()
    ]
    rows = F.array(*(F.struct(*map(F.lit, template)) for template in templates))
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("template", "label", "text")
    )
