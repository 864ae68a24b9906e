"""Labelled templates for the names and standard notices of common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """Text that indicates the license ``label`` when found in a document."""

    label: str
    text: str


# The three license names that every scan counts separately.
BASE_PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

ADDITIONAL_PHRASES = (
    Template("agpl", "affero general public license"),
    Template("lgpl", "lesser general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("bsd", "bsd license"),
    Template("bsd", "bsd 2-clause"),
    Template("bsd", "bsd 3-clause"),
    Template("isc", "isc license"),
    Template("cc0", "cc0 1.0"),
    Template("cc-by", "cc by 3.0"),
    Template("cc-by", "cc by 4.0"),
    Template("cc-by", "creative commons attribution 4.0"),
    Template("cc-by-sa", "cc by-sa"),
    Template("cc-by-sa", "creative commons attribution-sharealike"),
    Template("cc-by-nc", "cc by-nc"),
    Template("cc-by-nc", "creative commons attribution-noncommercial"),
    Template("cc-by-nd", "cc by-nd"),
    Template("cc-by-nd", "creative commons attribution-noderivatives"),
    Template("mit", "spdx-license-identifier: mit"),
    Template("apache", "spdx-license-identifier: apache"),
    Template("gpl", "spdx-license-identifier: gpl"),
    Template("all-rights-reserved", "all rights reserved"),
)

# The opening words of the licenses' published notices.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License, or (at your option) any later version.",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
        "copy of the MPL was not distributed with this file, You can obtain one at",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to "
        "copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial",
    ),
)
