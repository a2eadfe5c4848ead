"""Common license names and notice templates used for license detection."""

from typing import NamedTuple


class Notice(NamedTuple):
    """A notice text and the label of the license it identifies."""

    label: str
    text: str


# License names, matched wherever their words appear consecutively.
LICENSE_NAMES = (
    Notice("mit", "MIT License"),
    Notice("apache", "Apache License"),
    Notice("gpl", "General Public License"),
)

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Excerpts from standard license notices. Related licenses share most of their text, so their
# templates include only the distinguishing part.
TEMPLATES = (
    Notice("mit", "under the MIT License"),
    Notice(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    Notice("apache", "Licensed under the Apache License, Version 2.0"),
    Notice(
        "apache",
        """Licensed to the Apache Software Foundation (ASF) under one or more contributor license
        agreements""",
    ),
    Notice("gpl", "the GNU General Public License"),
    Notice("lgpl", "GNU Lesser General Public License"),
    Notice("agpl", "GNU Affero General Public License"),
    Notice("gfdl", "GNU Free Documentation License"),
    Notice("mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    Notice(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    Notice(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted""",
    ),
    Notice(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Notice("cc0", "CC0 1.0 Universal"),
    *(
        Notice(f"cc-{abbrev.lower()}", text)
        for abbrev, name in _CREATIVE_COMMONS.items()
        for text in (
            f"CC {abbrev} 3.0",
            f"CC {abbrev} 4.0",
            f"{name} 4.0 International",
        )
    ),
    Notice("all-rights-reserved", "All rights reserved"),
)
