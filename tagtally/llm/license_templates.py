"""Default templates for license detection: license names and standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A reference ``text`` that identifies the license ``label``.

    A document span matches if the fraction of aligned words is at least ``min_score`` in both the
    span and the template. A ``min_score`` of 1 requires an exact, contiguous word match.
    """

    label: str
    text: str
    min_score: float = 1.0


# Allow fuzzy matches: notices vary in years, names and wording, and often omit the last sentence.
NOTICE_MIN_SCORE = 0.6

# Names of the three most common licenses.
COMMON_NAMES = (
    Template("mit", "MIT License"),
    Template("apache", "Apache License"),
    Template("gpl", "General Public License"),
)

# Names of other licenses, plus the standard phrase for granting no license.
OTHER_NAMES = (
    Template("agpl", "Affero General Public License"),
    Template("lgpl", "Lesser General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("bsd", "BSD License"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by", "CC BY 4.0"),
    Template("cc-by-nc", "CC BY-NC"),
    Template("cc-by-nd", "CC BY-ND"),
    Template("cc-by-sa", "CC BY-SA"),
    Template("all-rights-reserved", "All rights reserved"),
)

# The opening text of each license's standard notice.
NOTICES = (
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions:""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "apache",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either
        version 3 of the License, or (at your option) any later version.""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code
        must retain the above copyright notice, this list of conditions and the following
        disclaimer.""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "mpl",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If
        a copy of the MPL was not distributed with this file, You can obtain one at""",
        NOTICE_MIN_SCORE,
    ),
    Template(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free
        to copy, modify, publish, use, compile, sell, or distribute this software, either in source
        code form or as a compiled binary, for any purpose, commercial or non-commercial, and by
        any means.""",
        NOTICE_MIN_SCORE,
    ),
)

TEMPLATES = COMMON_NAMES + OTHER_NAMES + NOTICES
