"""Text and notice templates for common licences, labelled with their SPDX identifiers.

Words in square brackets distinguish similar licences and are required for a match.
"""

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_ENDORSEMENT = """
Neither the name of the copyright holder nor the names of its contributors may be used to [endorse] or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
This software is provided by the copyright holders and contributors "as is" and any express or implied warranties,
including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are
disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental,
special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or
services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability,
whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use
of this software, even if advised of the possibility of such damage.
"""

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. The Software is
provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of
merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright
holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the Software or the use or other dealings in the Software.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
"""

_APACHE_NOTICE = """
Licensed under the [Apache] License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "as is" basis,
without warranties or conditions of any kind, either express or implied. See the License for the specific language
governing permissions and limitations under the License.
"""

_MOZILLA_NOTICE = """
This Source Code Form is subject to the terms of the [Mozilla] Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_UNLICENSE = """
This is free and [unencumbered] software released into the public domain. Anyone is free to copy, modify, publish,
use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means.
"""

_GNU_NOTICE = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version [{version}] of the License, or (at your option) any later version.
"""

# SPDX identifier, name and version of each GNU licence.
_GNU = [
    ("GPL-2.0", "[GNU] General Public License", "2"),
    ("GPL-3.0", "[GNU] General Public License", "3"),
    ("LGPL-2.1", "[GNU Lesser] General Public License", "2.1"),
    ("LGPL-3.0", "[GNU Lesser] General Public License", "3"),
    ("AGPL-3.0", "[GNU Affero] General Public License", "3"),
]

# Abbreviation and name of each Creative Commons licence.
_CREATIVE_COMMONS = [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]

TEMPLATES = (
    ("MIT", _MIT),
    ("MIT", "Released under the [MIT] License"),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_OPENING + _BSD_DISCLAIMER),
    ("BSD-3-Clause", _BSD_OPENING + _BSD_ENDORSEMENT + _BSD_DISCLAIMER),
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the [Apache] License, Version [2].0"),
    ("MPL-2.0", _MOZILLA_NOTICE),
    ("Unlicense", _UNLICENSE),
    *(
        (spdx, _GNU_NOTICE.format(name=name, version=version))
        for spdx, name, version in _GNU
    ),
    *(
        (spdx, f"Licensed under the {name}, version [{version}]")
        for spdx, name, version in _GNU
    ),
    *(
        (f"CC-{abbrev}-4.0", f"Licensed under [CC {abbrev} 4].0")
        for abbrev, _ in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbrev}-4.0",
            f"Licensed under a [Creative Commons {name} 4].0 International License",
        )
        for abbrev, name in _CREATIVE_COMMONS
    ),
    ("CC0-1.0", "Dedicated to the public domain under [CC0] 1.0 Universal"),
    ("LicenseRef-All-Rights-Reserved", "[All rights reserved]"),
)
