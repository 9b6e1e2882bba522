"""Signatures of software, font, data and content licenses.

Each line of ``RULES`` reads ``kind | label | keyword | pattern``.  Patterns are matched against a
text's lower-case words, joined by single blanks, so line breaks, comment signs and punctuation do
not matter: "GPL-3.0+" reads ``gpl 3 0``.  They match whole words.  Every match of a pattern contains
its keyword, which lets a scan skip the patterns whose keyword a text lacks.  Labels are lower-case
SPDX identifiers where one exists.

Kinds, from the strongest evidence to the weakest: a ``grant`` states the terms, a ``tag`` is a
machine-readable identifier, a ``name`` gives a license with its version, a ``link`` its address, and
a ``mention`` only its family.
"""

from __future__ import annotations

#: How sure each kind makes a detection; the order is the order of precedence.
KINDS = {"grant": 1.0, "tag": 0.95, "name": 0.85, "link": 0.75, "mention": 0.5}

RULES = r"""
grant | gpl-3.0-or-later | general public license | either version 3 of the license or at your option any later version .{0,300}?general public license|general public license .{0,120}?either version 3 of the license or at your option any later version
grant | gpl-2.0-or-later | general public license | general public license .{0,120}?either version 2 of the license or at your option any later version
grant | gpl-2.0-only | general public license | general public license version 2 as published by the free software foundation
grant | gpl-3.0-only | general public license | general public license version 3 as published by the free software foundation
grant | gpl-3.0 | general public license | (licensed|released|distributed|available|published) under (the )?(terms of the )?gnu general public license (version|v) ?3( 0)?
grant | gpl-2.0 | general public license | (licensed|released|distributed|available|published) under (the )?(terms of the )?gnu general public license (version|v) ?2( 0)?
grant | gpl-3.0-or-later | general public license | gnu general public license (version|v) ?3( 0)? or (any )?later
grant | gpl-2.0-or-later | general public license | gnu general public license (version|v) ?2( 0)? or (any )?later
grant | lgpl-2.1-or-later | lesser general public license | lesser general public license .{0,120}?either version 2 1 of the license or at your option any later version
grant | lgpl-3.0-or-later | lesser general public license | lesser general public license .{0,120}?either version 3 of the license or at your option any later version
grant | lgpl-2.0-or-later | library general public license | library general public license .{0,120}?either version 2 of the license or at your option any later version
grant | agpl-3.0-or-later | affero general public license | affero general public license .{0,160}?either version 3 of the license or at your option any later version
grant | apache-2.0 | apache license | licensed under the apache license version 2 0( the license you may not use this file except in compliance with the license)?
grant | apache-2.0 | apache license | (released|distributed|available|published|provided) under (the )?(terms of the )?apache license (version |v )?2( 0)?
grant | apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
grant | mit | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
grant | mit | mit license | (licensed|released|distributed|available|published) under (the )?(terms of the )?mit license
grant | mit-0 | without restriction including without limitation the rights to use | without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
grant | x11 | x consortium | except as contained in this notice the name of the x consortium shall not be used in advertising
grant | bsd-2-clause | redistributions in binary form must reproduce | redistributions of source code must retain the above copyright notice .{0,160}?redistributions in binary form must reproduce the above copyright notice .{0,200}?this software is provided
grant | bsd-3-clause | may be used to endorse or promote products | neither the names? of .{1,160}?may be used to endorse or promote products derived from this software
grant | bsd-4-clause | all advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
grant | bsd-3-clause | bsd license | (licensed|released|distributed|available) under (the |a )?(terms of the )?(3 clause|new|modified|revised) bsd license
grant | bsd-2-clause | bsd license | (licensed|released|distributed|available) under (the |a )?(terms of the )?(2 clause|simplified|freebsd) bsd license
grant | bsd | bsd license | (licensed|released|distributed|available) under (the |a )?(terms of the )?bsd license
grant | bsd-3-clause | bsd style license | (use of this source code is )?governed by a bsd style license( that can be found in the license file)?
grant | 0bsd | permission to use copy modify and or distribute this software | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted( the software is provided)?
grant | isc | provided that the above copyright notice and this permission notice appear in all copies | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies
grant | mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v(ersion)? 2 0
grant | mpl-1.1 | mozilla public license | contents of this file are subject to the mozilla public license version 1 1
grant | mpl-1.0 | mozilla public license | contents of this file are subject to the mozilla public license version 1 0
grant | mpl-2.0 | mozilla public license | (licensed|released|distributed|available) under (the )?(terms of the )?mozilla public license (version |v )?2( 0)?
grant | epl-2.0 | eclipse public license | (made available|licensed|released|distributed) under the terms of the eclipse public license (version |v )?2 0
grant | epl-1.0 | eclipse public license | (made available|licensed|released|distributed) under the terms of the eclipse public license (version |v )?1 0
grant | cddl-1.0 | common development and distribution license | subject to the terms of the common development and distribution license( version 1 0)?
grant | unlicense | released into the public domain | this is free and unencumbered software released into the public domain
grant | wtfpl | want to | do what the fuck you want to public license
grant | zlib | plainly marked as such | altered source versions must be plainly marked as such and must not be misrepresented as being the original software
grant | bsl-1.0 | boost software license | (distributed|licensed|released) under the boost software license( version 1 0)?
grant | artistic-2.0 | artistic license | (licensed|released|distributed|available) under (the )?(terms of the )?artistic license (version |v )?2( 0)?
grant | artistic-1.0-perl | same terms as perl itself | (redistribute|modify|distributed|licensed) .{0,60}?under the same terms as perl itself
grant | psf-2.0 | python software foundation license | (licensed|released|distributed|available) under (the )?(terms of the )?python software foundation license( version 2)?
grant | php-3.01 | php license | subject to version 3 01 of the php license
grant | php-3.0 | php license | subject to version 3 0 of the php license
grant | postgresql | without a written agreement is hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
grant | ofl-1.1 | sil open font license | (this font software is )?licensed under the sil open font license( version 1 1)?
grant | gfdl-1.3 | free documentation license | under the terms of the gnu free documentation license version 1 3
grant | gfdl-1.2 | free documentation license | under the terms of the gnu free documentation license version 1 2
grant | gfdl-1.1 | free documentation license | under the terms of the gnu free documentation license version 1 1
grant | cc0-1.0 | waived all copyright and related | waived all copyright and related or neighboring rights
grant | cc0-1.0 | cc0 | (licensed|released|dedicated|available|published) (under|to the public domain under) (the )?(creative commons )?cc0( 1 0)?
grant | cc-by-4.0 | cc by 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by 4 0
grant | cc-by-3.0 | cc by 3 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by 3 0
grant | cc-by-sa-4.0 | cc by sa 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by sa 4 0
grant | cc-by-sa-3.0 | cc by sa 3 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by sa 3 0
grant | cc-by-nc-4.0 | cc by nc 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by nc 4 0
grant | cc-by-nc-3.0 | cc by nc 3 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by nc 3 0
grant | cc-by-nd-4.0 | cc by nd 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by nd 4 0
grant | cc-by-nc-sa-4.0 | cc by nc sa 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by nc sa 4 0
grant | cc-by-nc-nd-4.0 | cc by nc nd 4 0 | (licensed|released|available|published|shared|distributed) under (the |a )?(creative commons )?cc by nc nd 4 0
grant | cc-by | creative commons attribution | (licensed|released|available|published|distributed) under (the |a )?creative commons attribution( \d 0)?( international| unported| generic)?( public)? licen[cs]e
grant | cc-by-sa | creative commons attribution share | (licensed|released|available|published|distributed) under (the |a )?creative commons attribution share ?alike( \d 0)?( international| unported| generic)?( public)? licen[cs]e
grant | public-domain | public domain | (this work|this file|this software|this code|this text|it) (is|has been) (placed |released |dedicated )?(in|into|to) the public domain
grant | proprietary | all rights reserved | (copyright|c) .{0,80}?all rights reserved
grant | proprietary | confidential | (this (document|file|software) (is|contains) )?(proprietary and confidential|confidential and proprietary)( information)?
grant | proprietary | without the prior written permission | no part of this (publication|book|work|document) may be reproduced .{0,200}?without the prior written permission
grant | ms-pl | microsoft public license | (licensed|released|distributed|available) under (the )?(terms of the )?microsoft public license
grant | ms-rl | microsoft reciprocal license | (licensed|released|distributed|available) under (the )?(terms of the )?microsoft reciprocal license
grant | eupl-1.2 | european union public licence | licensed under the (eupl|european union public licence)( version| v)? ?1 2 .{0,120}?european union public licence|licensed under the european union public licence (version |v )?1 2
grant | beerware | buy me a beer | (you can|you may) buy me a beer in return
grant | json | good not evil | the software shall be used for good not evil
grant | elastic-2.0 | elastic license | (licensed|released) under (the )?(terms of the )?elastic license (version |v )?2( 0)?
grant | sspl-1.0 | server side public license | (subject to|licensed under|under) the (terms of the )?server side public license (version 1|v1)
grant | busl-1.1 | business source license | (licensed|released|governed) (under|by) the business source license( 1 1| version 1 1)?
grant | bigscience-openrail-m | openrail | (licensed|released|available) under (the )?(bigscience |creativeml )?openrail( m)?( license)?
tag | 0bsd | spdx license identifier 0bsd | spdx license identifier 0bsd
tag | afl-3.0 | spdx license identifier afl | spdx license identifier afl 3 0
tag | agpl-3.0-only | spdx license identifier agpl | spdx license identifier agpl 3 0( only)?
tag | agpl-3.0-or-later | spdx license identifier agpl | spdx license identifier agpl 3 0 or later
tag | apache-1.1 | spdx license identifier apache | spdx license identifier apache 1 1
tag | apache-2.0 | spdx license identifier apache | spdx license identifier apache 2 0
tag | artistic-2.0 | spdx license identifier artistic | spdx license identifier artistic 2 0
tag | bsd-2-clause | spdx license identifier bsd | spdx license identifier bsd 2 clause
tag | bsd-3-clause | spdx license identifier bsd | spdx license identifier bsd 3 clause
tag | bsd-4-clause | spdx license identifier bsd | spdx license identifier bsd 4 clause
tag | bsl-1.0 | spdx license identifier bsl | spdx license identifier bsl 1 0
tag | busl-1.1 | spdx license identifier busl | spdx license identifier busl 1 1
tag | cc0-1.0 | spdx license identifier cc0 | spdx license identifier cc0 1 0
tag | cc-by-3.0 | spdx license identifier cc by | spdx license identifier cc by 3 0
tag | cc-by-4.0 | spdx license identifier cc by | spdx license identifier cc by 4 0
tag | cc-by-sa-4.0 | spdx license identifier cc by sa | spdx license identifier cc by sa 4 0
tag | cc-by-nc-4.0 | spdx license identifier cc by nc | spdx license identifier cc by nc 4 0
tag | cddl-1.0 | spdx license identifier cddl | spdx license identifier cddl 1 0
tag | epl-1.0 | spdx license identifier epl | spdx license identifier epl 1 0
tag | epl-2.0 | spdx license identifier epl | spdx license identifier epl 2 0
tag | eupl-1.2 | spdx license identifier eupl | spdx license identifier eupl 1 2
tag | gpl-2.0-only | spdx license identifier gpl | spdx license identifier gpl 2 0( only)?
tag | gpl-2.0-or-later | spdx license identifier gpl | spdx license identifier gpl 2 0 or later
tag | gpl-3.0-only | spdx license identifier gpl | spdx license identifier gpl 3 0( only)?
tag | gpl-3.0-or-later | spdx license identifier gpl | spdx license identifier gpl 3 0 or later
tag | isc | spdx license identifier isc | spdx license identifier isc
tag | lgpl-2.1-only | spdx license identifier lgpl | spdx license identifier lgpl 2 1( only)?
tag | lgpl-2.1-or-later | spdx license identifier lgpl | spdx license identifier lgpl 2 1 or later
tag | lgpl-3.0-only | spdx license identifier lgpl | spdx license identifier lgpl 3 0( only)?
tag | lgpl-3.0-or-later | spdx license identifier lgpl | spdx license identifier lgpl 3 0 or later
tag | mit | spdx license identifier mit | spdx license identifier mit
tag | mit-0 | spdx license identifier mit | spdx license identifier mit 0
tag | mpl-2.0 | spdx license identifier mpl | spdx license identifier mpl 2 0
tag | ms-pl | spdx license identifier ms pl | spdx license identifier ms pl
tag | ofl-1.1 | spdx license identifier ofl | spdx license identifier ofl 1 1
tag | postgresql | spdx license identifier postgresql | spdx license identifier postgresql
tag | psf-2.0 | spdx license identifier psf | spdx license identifier psf 2 0
tag | unlicense | spdx license identifier unlicense | spdx license identifier unlicense
tag | wtfpl | spdx license identifier wtfpl | spdx license identifier wtfpl
tag | zlib | spdx license identifier zlib | spdx license identifier zlib
tag | apache-2.0 | osi approved apache | license osi approved apache software license
tag | mit | osi approved mit | license osi approved mit license
tag | bsd | osi approved bsd | license osi approved bsd license
tag | gpl-3.0 | osi approved gnu general public license v3 | license osi approved gnu general public license v3( gplv3)?
tag | gpl-2.0 | osi approved gnu general public license v2 | license osi approved gnu general public license v2( gplv2)?
tag | lgpl-3.0 | osi approved gnu lesser general public license v3 | license osi approved gnu lesser general public license v3( lgplv3)?
tag | mpl-2.0 | osi approved mozilla public license | license osi approved mozilla public license 2 0( mpl 2 0)?
tag | isc | osi approved isc | license osi approved isc license( iscl)?
tag | psf-2.0 | osi approved python software foundation | license osi approved python software foundation license
name | gpl-1.0 | general public license | (gnu )?general public license (version|v) ?1( 0)?
name | gpl-2.0 | general public license | (gnu )?general public license (version|v) ?2( 0)?
name | gpl-3.0 | general public license | (gnu )?general public license (version|v) ?3( 0)?
name | gpl-2.0 | gpl | (gnu )?(gplv2|gpl v2|gpl 2( 0)?|gpl version 2)( only)?
name | gpl-3.0 | gpl | (gnu )?(gplv3|gpl v3|gpl 3( 0)?|gpl version 3)( only)?
name | gpl-2.0-or-later | gpl | (gnu )?(gplv2|gpl v2|gpl 2( 0)?|gpl version 2) or (any )?later
name | gpl-3.0-or-later | gpl | (gnu )?(gplv3|gpl v3|gpl 3( 0)?|gpl version 3) or (any )?later
name | lgpl-2.0 | library general public license | (gnu )?library general public license (version|v) ?2( 0)?
name | lgpl-2.1 | lesser general public license | (gnu )?lesser general public license (version|v) ?2 1
name | lgpl-3.0 | lesser general public license | (gnu )?lesser general public license (version|v) ?3( 0)?
name | lgpl-2.1 | lgpl | (gnu )?(lgplv2 1|lgpl v?2 1|lgpl version 2 1)
name | lgpl-3.0 | lgpl | (gnu )?(lgplv3|lgpl v?3( 0)?|lgpl version 3)
name | agpl-3.0 | affero general public license | (gnu )?affero general public license (version|v) ?3( 0)?
name | agpl-3.0 | agpl | (gnu )?(agplv3|agpl v?3( 0)?|agpl version 3)
name | apache-1.0 | apache | apache (software )?license (version |v )?1 0
name | apache-1.1 | apache | apache (software )?license (version |v )?1 1
name | apache-2.0 | apache | apache (software )?(license )?(version |v )?2 0
name | apache-2.0 | apache | apache (license )?v2( 0)?
name | mit | mit license | the mit license( mit)?
name | mit | expat license | (the )?expat license
name | bsd-2-clause | bsd | (bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd)( license)?
name | bsd-3-clause | bsd | (bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd)( license)?
name | bsd-4-clause | bsd | (bsd 4 clause|4 clause bsd|four clause bsd|original bsd|old bsd)( license)?
name | mpl-1.1 | mozilla public license | mozilla public license (version |v )?1 1
name | mpl-2.0 | mozilla public license | mozilla public license (version |v )?2 0
name | mpl-2.0 | mpl | mpl v?2 0
name | mpl-1.1 | mpl | mpl v?1 1
name | epl-1.0 | eclipse public license | eclipse public license (version |v )?1 0
name | epl-2.0 | eclipse public license | eclipse public license (version |v )?2 0
name | edl-1.0 | eclipse distribution license | eclipse distribution license (version |v )?1 0
name | cddl-1.0 | common development and distribution license | common development and distribution license( cddl)?( version| v)? ?1 0
name | cddl-1.1 | common development and distribution license | common development and distribution license( cddl)?( version| v)? ?1 1
name | cpl-1.0 | common public license | common public license (version |v )?1 0
name | ipl-1.0 | ibm public license | ibm public license (version |v )?1 0
name | cc-by-1.0 | cc by | cc by 1 0
name | cc-by-2.0 | cc by | cc by 2 0
name | cc-by-2.5 | cc by | cc by 2 5
name | cc-by-3.0 | cc by | cc by 3 0
name | cc-by-4.0 | cc by | cc by 4 0
name | cc-by-sa-2.0 | cc by sa | cc by sa 2 0
name | cc-by-sa-2.5 | cc by sa | cc by sa 2 5
name | cc-by-sa-3.0 | cc by sa | cc by sa 3 0
name | cc-by-sa-4.0 | cc by sa | cc by sa 4 0
name | cc-by-nc-2.0 | cc by nc | cc by nc 2 0
name | cc-by-nc-3.0 | cc by nc | cc by nc 3 0
name | cc-by-nc-4.0 | cc by nc | cc by nc 4 0
name | cc-by-nd-3.0 | cc by nd | cc by nd 3 0
name | cc-by-nd-4.0 | cc by nd | cc by nd 4 0
name | cc-by-nc-sa-3.0 | cc by nc sa | cc by nc sa 3 0
name | cc-by-nc-sa-4.0 | cc by nc sa | cc by nc sa 4 0
name | cc-by-nc-nd-3.0 | cc by nc nd | cc by nc nd 3 0
name | cc-by-nc-nd-4.0 | cc by nc nd | cc by nc nd 4 0
name | cc-by-4.0 | creative commons attribution 4 0 | creative commons attribution 4 0( international)?( public)?( license)?
name | cc-by-3.0 | creative commons attribution 3 0 | creative commons attribution 3 0( unported)?( license)?
name | cc-by-sa-4.0 | creative commons attribution share | creative commons attribution share ?alike 4 0( international)?( public)?( license)?
name | cc-by-sa-3.0 | creative commons attribution share | creative commons attribution share ?alike 3 0( unported)?( license)?
name | cc-by-nc-4.0 | creative commons attribution non | creative commons attribution non ?commercial 4 0( international)?( public)?( license)?
name | cc-by-nc-sa-4.0 | creative commons attribution non | creative commons attribution non ?commercial share ?alike 4 0( international)?( public)?( license)?
name | cc-by-nc-nd-4.0 | creative commons attribution non | creative commons attribution non ?commercial no ?deriv(s|atives) 4 0( international)?( public)?( license)?
name | cc-by-nd-4.0 | creative commons attribution no | creative commons attribution no ?deriv(s|atives) 4 0( international)?( public)?( license)?
name | cc0-1.0 | cc0 | (creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?
name | pddl-1.0 | public domain dedication and license | (open data commons )?public domain dedication and license( pddl)?( v?1 0)?
name | odbl-1.0 | open database license | (open data commons )?open database license( odbl)?( v?1 0)?
name | odc-by-1.0 | open data commons attribution license | open data commons attribution license( odc by)?( v?1 0)?
name | cdla-permissive-2.0 | community data license agreement permissive | community data license agreement permissive( version)? 2 0
name | cdla-permissive-1.0 | community data license agreement permissive | community data license agreement permissive( version)? 1 0
name | cdla-sharing-1.0 | community data license agreement sharing | community data license agreement sharing( version)? 1 0
name | ogl-uk-3.0 | open government licence | open government licence (version |v )?3 0
name | ogl-uk-2.0 | open government licence | open government licence (version |v )?2 0
name | etalab-2.0 | licence ouverte | licence ouverte (open licence )?(version |v )?2 0
name | gfdl-1.2 | free documentation license | (gnu )?free documentation license (version |v )?1 2
name | gfdl-1.3 | free documentation license | (gnu )?free documentation license (version |v )?1 3
name | ofl-1.1 | open font license | (sil )?open font license( ofl)?( version| v)? ?1 1
name | afl-3.0 | academic free license | academic free license (version |v )?3 0
name | osl-3.0 | open software license | open software license (version |v )?3 0
name | eupl-1.1 | eupl | eupl v?1 1
name | eupl-1.2 | eupl | eupl v?1 2
name | cecill-2.1 | cecill | cecill( free software license agreement)?( version| v)? ?2 1
name | cecill-b | cecill b | cecill b( license)?
name | cecill-c | cecill c | cecill c( license)?
name | artistic-1.0 | artistic license | artistic license (version |v )?1 0
name | artistic-2.0 | artistic license | artistic license (version |v )?2( 0)?
name | ncsa | ncsa open source license | (university of illinois )?ncsa open source license
name | w3c | w3c software notice and license | w3c software notice and license
name | bsl-1.0 | boost software license | boost software license version 1 0
name | unicode-dfs-2016 | unicode inc license agreement | unicode inc license agreement data files and software
name | openssl | openssl license | openssl license
name | python-2.0 | psf license agreement for python | psf license agreement for python( \d+){0,3}
name | zpl-2.1 | zope public license | zope public license( zpl)?( version| v)? ?2 1
name | upl-1.0 | universal permissive license | (the )?universal permissive license( upl)?( version| v)? ?1 0
name | mulanpsl-2.0 | mulan permissive software license | mulan permissive software license( v2| version 2)
name | blueoak-1.0.0 | blue oak model license | blue oak model license( 1 0 0)?
name | llama-2-community | llama 2 community license | llama 2 community license( agreement)?
name | llama-3-community | llama 3 community license | llama 3 community license( agreement)?
link | apache-2.0 | apache org licenses | (https? )?(www )?apache org licenses license 2 0( txt| html)?
link | gpl-3.0 | gnu org licenses | (https? )?(www )?gnu org licenses gpl 3 0( txt| html| en html)?
link | gpl-2.0 | gnu org licenses | (https? )?(www )?gnu org licenses (old licenses )?gpl 2 0( txt| html| en html)?
link | lgpl-3.0 | gnu org licenses | (https? )?(www )?gnu org licenses lgpl 3 0( txt| html| en html)?
link | agpl-3.0 | gnu org licenses | (https? )?(www )?gnu org licenses agpl 3 0( txt| html| en html)?
link | gfdl-1.3 | gnu org licenses | (https? )?(www )?gnu org licenses fdl 1 3( txt| html| en html)?
link | gpl | gnu org licenses | (https? )?(www )?gnu org licenses( gpl)?( txt| html)?
link | mit | opensource org | (https? )?(www )?opensource org licenses? mit( license)?( php| html)?
link | bsd-3-clause | opensource org | (https? )?(www )?opensource org licenses? bsd 3 clause
link | bsd-2-clause | opensource org | (https? )?(www )?opensource org licenses? bsd 2 clause
link | isc | opensource org | (https? )?(www )?opensource org licenses? isc
link | mpl-2.0 | mozilla org mpl | (https? )?(www )?mozilla org mpl 2 0
link | mpl-1.1 | mozilla org mpl | (https? )?(www )?mozilla org mpl( mpl 1 1)?( html)?
link | epl-1.0 | eclipse org legal | (https? )?(www )?eclipse org legal epl v10( html)?
link | epl-2.0 | eclipse org legal | (https? )?(www )?eclipse org legal epl (v20|2 0)( html)?
link | bsl-1.0 | boost org license | (https? )?(www )?boost org license 1 0( txt)?
link | unlicense | unlicense org | (https? )?(www )?unlicense org
link | ofl-1.1 | scripts sil org ofl | (https? )?scripts sil org ofl
link | cc0-1.0 | creativecommons org publicdomain | (https? )?(www )?creativecommons org publicdomain zero 1 0
link | public-domain | creativecommons org publicdomain | (https? )?(www )?creativecommons org publicdomain mark 1 0
link | cc-by-4.0 | creativecommons org licenses by | (https? )?(www )?creativecommons org licenses by 4 0
link | cc-by-3.0 | creativecommons org licenses by | (https? )?(www )?creativecommons org licenses by 3 0
link | cc-by-2.0 | creativecommons org licenses by | (https? )?(www )?creativecommons org licenses by 2 0
link | cc-by-sa-4.0 | creativecommons org licenses by sa | (https? )?(www )?creativecommons org licenses by sa 4 0
link | cc-by-sa-3.0 | creativecommons org licenses by sa | (https? )?(www )?creativecommons org licenses by sa 3 0
link | cc-by-nc-4.0 | creativecommons org licenses by nc | (https? )?(www )?creativecommons org licenses by nc 4 0
link | cc-by-nd-4.0 | creativecommons org licenses by nd | (https? )?(www )?creativecommons org licenses by nd 4 0
link | cc-by-nc-sa-4.0 | creativecommons org licenses by nc sa | (https? )?(www )?creativecommons org licenses by nc sa 4 0
link | cc-by-nc-nd-4.0 | creativecommons org licenses by nc nd | (https? )?(www )?creativecommons org licenses by nc nd 4 0
link | odbl-1.0 | opendatacommons org licenses | (https? )?(www )?opendatacommons org licenses odbl( 1 0)?
mention | lgpl | lesser general public license | (gnu )?lesser general public license
mention | agpl | affero general public license | (gnu )?affero general public license
mention | gpl | general public license | (gnu )?general public license
mention | apache | apache license | (the )?apache license
mention | mit | mit license | mit license
mention | bsd | bsd license | bsd license
mention | isc | isc license | isc license
mention | mpl | mozilla public license | mozilla public license
mention | epl | eclipse public license | eclipse public license
mention | cddl | common development and distribution license | common development and distribution license
mention | artistic | artistic license | artistic license
mention | zlib | zlib | (zlib|zlib libpng) license
mention | cc-by | cc by | cc by
mention | cc-by-sa | cc by sa | cc by sa
mention | cc-by-nc | cc by nc | cc by nc
mention | cc-by-nd | cc by nd | cc by nd
mention | cc-by-nc-sa | cc by nc sa | cc by nc sa
mention | cc-by-nc-nd | cc by nc nd | cc by nc nd
mention | creative-commons | creative commons licen | (a )?creative commons licen[cs]e
mention | gfdl | free documentation license | (gnu )?free documentation license
mention | public-domain | public domain | (in|into|to) the public domain
mention | ofl | open font license | (sil )?open font license
"""
