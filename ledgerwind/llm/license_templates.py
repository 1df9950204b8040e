"""Default templates for license scanning. Callers can supply their own, such as full texts from a license list."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. A name template matches only when all its words appear consecutively."""

    label: str
    text: str
    is_name: bool = False


NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License", is_name=True),
    LicenseTemplate("apache", "Apache License", is_name=True),
    LicenseTemplate("gpl", "General Public License", is_name=True),
)

# Standard notices for these public licenses, and their common short forms.
NOTICE_TEMPLATES = (
    LicenseTemplate("mit", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate("apache", "Licensed under the Apache License, Version 2.0"),
    LicenseTemplate("gpl", "Licensed under the GNU General Public License"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

TEMPLATES = NAME_TEMPLATES + NOTICE_TEMPLATES
