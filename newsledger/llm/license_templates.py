"""Default licence names and notice templates for the licence scan."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a licence notice and the key phrases that a match must contain verbatim."""

    label: str
    text: str
    key_phrases: tuple[str, ...]


# Maps each licence name to its label.
LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The opening words of the standard notices of public licences, and common one-line forms.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation",
        ("affero general public license",),
    ),
    LicenseTemplate(
        "all-rights-reserved", "All rights reserved", ("all rights reserved",)
    ),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("apache license", "2.0"),
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "bsl-1.0",
        "Distributed under the Boost Software License, Version 1.0",
        ("boost software license",),
    ),
    LicenseTemplate(
        "cc-by",
        "Creative Commons Attribution 4.0 International License",
        ("commons attribution 4.0",),
    ),
    LicenseTemplate("cc-by-nc", "CC BY-NC", ("cc by-nc",)),
    LicenseTemplate(
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial",
        ("attribution-noncommercial",),
    ),
    LicenseTemplate("cc-by-nd", "CC BY-ND", ("cc by-nd",)),
    LicenseTemplate(
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives",
        ("attribution-noderivatives",),
    ),
    LicenseTemplate("cc-by-sa", "CC BY-SA", ("cc by-sa",)),
    LicenseTemplate(
        "cc-by-sa",
        "Creative Commons Attribution-ShareAlike",
        ("attribution-sharealike",),
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("cc0",)),
    LicenseTemplate(
        "epl",
        "made available under the terms of the Eclipse Public License",
        ("eclipse public license",),
    ),
    LicenseTemplate(
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License",
        ("free documentation license",),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
        ("gnu general public license", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "the terms of the GNU General Public License as published by the Free Software Foundation, either version 3",
        ("gnu general public license", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("with or without fee",),
    ),
    LicenseTemplate(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation",
        ("lesser general public license",),
    ),
    LicenseTemplate("mit", "Released under the MIT License", ("mit license",)),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        ("free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("mozilla public license", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
        "software",
        ("must not be misrepresented",),
    ),
)
