"""Public license notices, as they stand in files and at the foot of texts."""

TEMPLATES = {
    "MIT#line": "Released under the MIT License.",
    "MIT#licensed": "Licensed under the MIT License.",
    "MIT#grant": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included
in all copies or substantial portions of the Software.""",
    "Apache-2.0#line": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0#header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by
applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES
OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
    "GPL-3.0#line": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0#header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "GPL-2.0#line": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0#header": """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General
Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "LGPL-3.0#line": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0#header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.""",
    "LGPL-2.1#line": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1#header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser
General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later
version.""",
    "LGPL-2.0#header": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library
General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later
version.""",
    "AGPL-3.0#line": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0#header": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero
General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later
version.""",
    "BSD#terms": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "ISC#grant": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MPL-2.0#header": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0#line": "Licensed under CC BY 4.0.",
    "CC-BY-SA-4.0#line": "Licensed under CC BY-SA 4.0.",
    "CC-BY-NC-4.0#line": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0#long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC0-1.0#line": "Licensed under CC0 1.0.",
    "CC0-1.0#name": "CC0 1.0 Universal",
    "CC0-1.0#waiver": """To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights
to this software to the public domain worldwide. This software is distributed without any warranty.""",
    "CC0-1.0#work": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
work.""",
    "Unlicense#grant": "This is free and unencumbered software released into the public domain.",
    "All rights reserved": "All rights reserved.",
}
#: The one-line notices of source files; the text before a colon names the license, the rest is its identifier.
for name in ("MIT", "Apache-2.0", "GPL-3.0", "GPL-2.0", "LGPL-3.0", "LGPL-2.1", "LGPL-2.0", "AGPL-3.0", "BSD:BSD-2-Clause", "BSD:BSD-3-Clause",
             "ISC", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "CC0-1.0", "Unlicense"):
    TEMPLATES[f"{name.split(':')[0]}#SPDX {name}"] = f"SPDX-License-Identifier: {name.split(':')[-1]}"
