"""Signatures of licences: one rule per line, the most telling first within a licence.

A rule is a priority, a label, a keyword and a regular expression, separated by bars.  They are matched
against lower-case words joined by single spaces, so "Version 2.0" reads "version 2 0"; the expression
always starts and ends at a word's edge, and the keyword occurs in all that it matches.  Priorities: 3 a
passage of the licence or a grant that names it with its version, 2 its name, 1 wording that many
licences share.
"""

RULES = r"""
3|apache-2.0|apache license|licensed under the apache license version 2( 0)?
3|apache-2.0|apache org licenses|(https? )?(www )?apache org licenses license 2 0( txt| html)?
3|apache-2.0|apache|spdx license identifier apache 2 0
3|apache-2.0|apache license|apache license version 2 0 january 2004
2|apache-2.0|apache|apache (software )?licen[sc]e (version |v )?2( 0)?
2|apache-2.0|apache|apache 2 0 licen[sc]e
2|apache-1.1|apache|apache (software )?licen[sc]e (version |v )?1 1
2|apache-1.0|apache|apache (software )?licen[sc]e (version |v )?1 0
1|apache|apache|apache (software )?licen[sc]e
3|mit|permission is hereby granted|permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
3|mit|mit license|(released|licensed|distributed|available) under (the )?(terms of )?(the )?mit license
3|mit|mit|spdx license identifier mit
3|mit|opensource org|opensource org licenses mit( license)?( php)?
2|mit|mit|(the )?mit licen[sc]e
2|mit|expat|expat licen[sc]e
3|mit-0|mit no attribution|mit no attribution
3|mit-0|mit 0|spdx license identifier mit 0
3|bsd-3-clause|neither the name|neither the names? of .{1,120}? nor the names of (its|any|the) contributors may be used to endorse or promote products
3|bsd-3-clause|bsd 3|spdx license identifier bsd 3 clause
2|bsd-3-clause|bsd|(3|three) clause bsd( licen[sc]e)?
2|bsd-3-clause|bsd|bsd 3 clause( licen[sc]e)?
2|bsd-3-clause|bsd|(new|modified|revised) bsd licen[sc]e
3|bsd-2-clause|bsd 2|spdx license identifier bsd 2 clause
2|bsd-2-clause|bsd|(2|two) clause bsd( licen[sc]e)?
2|bsd-2-clause|bsd|bsd 2 clause( licen[sc]e)?
2|bsd-2-clause|bsd|(simplified|freebsd) bsd licen[sc]e
3|bsd-4-clause|advertising materials|all advertising materials mentioning features or use of this software must display the following acknowledge?ment
2|bsd-4-clause|bsd|(original|4 clause|four clause) bsd licen[sc]e
2|bsd-4-clause|bsd 4|bsd 4 clause( licen[sc]e)?
3|0bsd|0bsd|spdx license identifier 0bsd
2|0bsd|bsd|(zero clause|0 clause|free public) bsd licen[sc]e
1|bsd|redistribution and use|redistribution and use in source and binary forms with or without modification are permitted
1|bsd|bsd|bsd (style )?licen[sc]e
3|isc|permission to use copy modify|permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
3|isc|isc|spdx license identifier isc
2|isc|isc|isc licen[sc]e
3|agpl-3.0|affero|gnu affero general public license (as published by .{1,60}? )?(either )?version 3
3|agpl-3.0|agpl|spdx license identifier agpl 3 0( only| or later)?
2|agpl-3.0|agpl|(gnu )?agpl ?(v|version )? ?3( 0)?
1|agpl|affero|(gnu )?affero general public licen[sc]e
1|agpl|agpl|(gnu )?agpl
3|lgpl-3.0|lesser general public|gnu lesser general public license (as published by .{1,60}? )?(either )?version 3
3|lgpl-3.0|lgpl|spdx license identifier lgpl 3 0( only| or later)?
2|lgpl-3.0|lgpl|(gnu )?lgpl ?(v|version )? ?3( 0)?
3|lgpl-2.1|lesser general public|gnu lesser general public license (as published by .{1,60}? )?(either )?version 2 1
3|lgpl-2.1|lgpl|spdx license identifier lgpl 2 1( only| or later)?
2|lgpl-2.1|lgpl|(gnu )?lgpl ?(v|version )? ?2 1
3|lgpl-2.0|library general public|gnu library general public license (as published by .{1,60}? )?(either )?version 2
2|lgpl-2.0|lgpl|(gnu )?lgpl ?(v|version )? ?2( 0)?
1|lgpl|general public|(gnu )?(lesser|library) general public licen[sc]e
1|lgpl|lgpl|(gnu )?lgpl
3|gpl-3.0|general public|gnu general public license (as published by .{1,60}? )?(either )?version 3
3|gpl-3.0|gpl 3|spdx license identifier gpl 3 0( only| or later)?
2|gpl-3.0|gpl|(gnu )?gpl ?(v|version )? ?3( 0)?
2|gpl-3.0|gplv3|(gnu )?gplv3
3|gpl-2.0|general public|gnu general public license (as published by .{1,60}? )?(either )?version 2
3|gpl-2.0|gpl 2|spdx license identifier gpl 2 0( only| or later)?
2|gpl-2.0|gpl|(gnu )?gpl ?(v|version )? ?2( 0)?
2|gpl-2.0|gplv2|(gnu )?gplv2
2|gpl-1.0|general public|gnu general public license version 1
1|gpl|this program is free|this program is free software you can redistribute it and or modify it under the terms of the gnu general public license
1|gpl|gpl|(gnu )?gpl
2|gfdl-1.3|free documentation|gnu free documentation license version 1 3
2|gfdl-1.2|free documentation|gnu free documentation license version 1 2
2|gfdl-1.1|free documentation|gnu free documentation license version 1 1
1|gfdl|free documentation|(gnu )?free documentation licen[sc]e
1|gfdl|gfdl|gfdl
3|mpl-2.0|mozilla public|subject to the terms of the mozilla public license v(ersion)? 2 0
3|mpl-2.0|mpl|spdx license identifier mpl 2 0
2|mpl-2.0|mozilla public|mozilla public licen[sc]e (v|version )? ?2( 0)?
2|mpl-2.0|mpl|mpl (v|version )? ?2( 0)?
2|mpl-1.1|mozilla public|mozilla public licen[sc]e (v|version )? ?1 1
2|mpl-1.1|mpl|mpl 1 1
1|mpl|mozilla public|mozilla public licen[sc]e
3|epl-2.0|eclipse public|eclipse public license (v|version )? ?2 0
3|epl-2.0|epl|spdx license identifier epl 2 0
3|epl-1.0|eclipse public|eclipse public license (v|version )? ?1 0
3|epl-1.0|epl|spdx license identifier epl 1 0
1|epl|eclipse public|eclipse public licen[sc]e
2|edl-1.0|eclipse distribution|eclipse distribution licen[sc]e( v 1 0| version 1 0)?
2|cpl-1.0|common public|common public licen[sc]e( v 1 0| version 1 0)?
2|ipl-1.0|ibm public|ibm public licen[sc]e( version 1 0)?
2|cpal-1.0|common public attribution|common public attribution licen[sc]e( version 1 0)?
3|cddl-1.1|common development|common development and distribution licen[sc]e version 1 1
3|cddl-1.0|common development|common development and distribution licen[sc]e version 1 0
1|cddl|common development|common development and distribution licen[sc]e
1|cddl|cddl|cddl
3|eupl-1.2|european union public|european union public licen[sc]e (v|version )? ?1 2
2|eupl-1.2|eupl|eupl (v )?1 2
2|eupl-1.1|european union public|european union public licen[sc]e (v|version )? ?1 1
1|eupl|european union public|european union public licen[sc]e
3|cc0-1.0|public domain dedication|cc0 1 0 universal( cc0 1 0)?( public domain dedication)?
3|cc0-1.0|creativecommons org|creativecommons org publicdomain zero 1 0
2|cc0-1.0|cc0|cc0( 1 0)?
2|cc-pdm-1.0|creativecommons org|creativecommons org publicdomain mark 1 0
3|cc-by-nc-nd-4.0|creativecommons org|creativecommons org licenses by nc nd 4 0
3|cc-by-nc-nd-3.0|creativecommons org|creativecommons org licenses by nc nd 3 0
3|cc-by-nc-sa-4.0|creativecommons org|creativecommons org licenses by nc sa 4 0
3|cc-by-nc-sa-3.0|creativecommons org|creativecommons org licenses by nc sa 3 0
3|cc-by-nc-4.0|creativecommons org|creativecommons org licenses by nc 4 0
3|cc-by-nc-3.0|creativecommons org|creativecommons org licenses by nc 3 0
3|cc-by-nd-4.0|creativecommons org|creativecommons org licenses by nd 4 0
3|cc-by-nd-3.0|creativecommons org|creativecommons org licenses by nd 3 0
3|cc-by-sa-4.0|creativecommons org|creativecommons org licenses by sa 4 0
3|cc-by-sa-3.0|creativecommons org|creativecommons org licenses by sa 3 0
3|cc-by-4.0|creativecommons org|creativecommons org licenses by 4 0
3|cc-by-3.0|creativecommons org|creativecommons org licenses by 3 0
3|cc-by-nc-nd-4.0|attribution|attribution noncommercial noderivatives 4 0 international
3|cc-by-nc-sa-4.0|attribution|attribution noncommercial sharealike 4 0 international
3|cc-by-nc-4.0|attribution|attribution noncommercial 4 0 international
3|cc-by-nd-4.0|attribution|attribution noderivatives 4 0 international
3|cc-by-sa-4.0|attribution|attribution sharealike 4 0 international
3|cc-by-4.0|attribution|attribution 4 0 international
3|cc-by-nc-nd-3.0|attribution|attribution noncommercial noderivs 3 0 unported
3|cc-by-nc-sa-3.0|attribution|attribution noncommercial sharealike 3 0 unported
3|cc-by-nc-3.0|attribution|attribution noncommercial 3 0 unported
3|cc-by-nd-3.0|attribution|attribution noderivs 3 0 unported
3|cc-by-sa-3.0|attribution|attribution sharealike 3 0 unported
3|cc-by-3.0|attribution|attribution 3 0 unported
2|cc-by-nc-nd-4.0|cc by nc nd|cc by nc nd 4 0
2|cc-by-nc-sa-4.0|cc by nc sa|cc by nc sa 4 0
2|cc-by-nc-4.0|cc by nc|cc by nc 4 0
2|cc-by-nd-4.0|cc by nd|cc by nd 4 0
2|cc-by-sa-4.0|cc by sa|cc by sa 4 0
2|cc-by-4.0|cc by|cc by 4 0
2|cc-by-sa-3.0|cc by sa|cc by sa 3 0
2|cc-by-3.0|cc by|cc by 3 0
1|cc-by-nc-nd|cc by nc nd|cc by nc nd
1|cc-by-nc-sa|cc by nc sa|cc by nc sa
1|cc-by-nc|cc by nc|cc by nc
1|cc-by-nd|cc by nd|cc by nd
1|cc-by-sa|cc by sa|cc by sa
1|cc|creative commons|(under a )?creative commons( attribution)?( share ?alike| non ?commercial| no ?derivatives| no ?derivs)*( licen[sc]e)?
3|odbl-1.0|open database|open (data commons open )?database licen[sc]e( v1 0| 1 0)?
2|odbl-1.0|odbl|odbl( 1 0)?
2|odc-by-1.0|data commons attribution|open data commons attribution licen[sc]e( v1 0| 1 0)?
2|pddl-1.0|data commons public domain|open data commons public domain dedication and licen[sc]e
2|ogl-uk-3.0|open government|open government licen[sc]e (v|version )? ?3( 0)?
1|ogl|open government|open government licen[sc]e
2|cdla-permissive-2.0|community data|community data licen[sc]e agreement permissive version 2 0
2|cdla-permissive-1.0|community data|community data licen[sc]e agreement permissive version 1 0
2|cdla-sharing-1.0|community data|community data licen[sc]e agreement sharing version 1 0
3|unlicense|unencumbered|this is free and unencumbered software released into the public domain
3|unlicense|unlicense|spdx license identifier unlicense
2|unlicense|unlicense|(the )?unlicense
3|wtfpl|what the|do what the [^ ]+ you want to public licen[sc]e
2|wtfpl|wtfpl|wtfpl
3|zlib|misrepresented|the origin of this software must not be misrepresented you must not claim that you wrote the original software
3|zlib|zlib|spdx license identifier zlib
2|zlib|zlib|zlib( libpng)? licen[sc]e
2|libpng|libpng|libpng licen[sc]e
3|bsl-1.0|boost software|boost software license version 1 0
3|bsl-1.0|bsl|spdx license identifier bsl 1 0
1|bsl-1.0|boost|boost (software )?licen[sc]e
2|artistic-2.0|artistic|artistic licen[sc]e (v|version )? ?2( 0)?
2|artistic-1.0|artistic|artistic licen[sc]e (v|version )? ?1( 0)?
1|artistic|artistic|(perl )?artistic licen[sc]e
1|perl|same terms as perl|under the same terms as perl( itself| 5)?
2|afl-3.0|academic free|academic free licen[sc]e (v|version )? ?3( 0)?
2|afl-2.1|academic free|academic free licen[sc]e (v|version )? ?2 1
1|afl|academic free|academic free licen[sc]e
2|osl-3.0|open software|open software licen[sc]e (v|version )? ?3( 0)?
1|osl|open software|open software licen[sc]e
2|ecl-2.0|educational community|educational community licen[sc]e( version 2 0)?
2|ncsa|ncsa|(university of illinois )?ncsa open source licen[sc]e
2|upl-1.0|universal permissive|universal permissive licen[sc]e( version 1 0| v 1 0)?
2|python-2.0|python|(python software foundation|psf) licen[sc]e( agreement)?( version 2)?
2|php-3.01|php|php licen[sc]e (v|version )? ?3 01
1|php|php|php licen[sc]e
2|ruby|ruby|ruby (s )?licen[sc]e
2|openssl|openssl|openssl licen[sc]e
2|ssleay|ssleay|(original )?ssleay licen[sc]e
2|curl|curl|curl licen[sc]e
2|x11|x11|x11 licen[sc]e
2|w3c|w3c|w3c software (notice and )?(document )?licen[sc]e
2|postgresql|postgresql|postgresql licen[sc]e
2|sqlite-blessing|may you do good|may you do good and not evil
2|json|shall be used for good|the software shall be used for good not evil
2|ms-pl|microsoft public|microsoft public licen[sc]e( ms pl)?
2|ms-rl|microsoft reciprocal|microsoft reciprocal licen[sc]e( ms rl)?
2|ofl-1.1|open font|(sil )?open font licen[sc]e( version 1 1)?
2|bitstream-vera|bitstream vera|bitstream vera fonts? copyright
2|ubuntu-font|ubuntu font|ubuntu font licen[sc]e( version 1 0)?
2|lppl-1.3c|latex project|latex project public licen[sc]e (v|version )? ?1 3c?
1|lppl|latex project|latex project public licen[sc]e
2|qpl-1.0|q public|q public licen[sc]e( version 1 0)?
2|sleepycat|sleepycat|sleepycat licen[sc]e
2|vim|vim|vim licen[sc]e
2|intel|intel|intel open source licen[sc]e
2|apsl-2.0|apple public|apple public source licen[sc]e (v|version )? ?2( 0)?
2|nasa-1.3|nasa open|nasa open source agreement( version 1 3)?
2|cecill-2.1|cecill|cecill (free software licen[sc]e agreement )?(v|version )? ?2 1
1|cecill|cecill|cecill( b| c)?( licen[sc]e)?
2|mulan-psl-2.0|mulan|mulan permissive software licen[sc]e( version 2)?
2|blueoak-1.0.0|blue oak|blue oak model licen[sc]e( 1 0 0)?
2|beerware|beer|(the )?beer ?ware licen[sc]e
3|sspl-1.0|server side public|server side public licen[sc]e( v(ersion)? 1)?
3|busl-1.1|business source|business source licen[sc]e( 1 1)?
2|elastic-2.0|elastic|elastic licen[sc]e (v|version )? ?2( 0)?
2|commons-clause|commons clause|commons clause( licen[sc]e condition)?( v1 0)?
2|polyform-noncommercial|polyform|polyform noncommercial licen[sc]e( 1 0 0)?
2|openrail|openrail|(creativeml |bigscience )?(open ?rail|rail)( m)?( licen[sc]e)?
2|llama|llama|llama [0-9] ([0-9] )?community licen[sc]e( agreement)?
2|gemma|gemma|gemma terms of use
2|confidential|confidential|(proprietary and confidential|confidential and proprietary)
2|no-redistribution|prohibited|unauthori[sz]ed (copying|reproduction|distribution|use)( or distribution)? .{0,80}?(is )?(strictly )?prohibited
2|no-redistribution|without|(may not|no part .{0,60}?may) be (reproduced|redistributed|copied|republished).{0,80}? without (the )?(prior |express )*(written )?(permission|consent)
2|educational-use|educational|for (personal and )?(non ?commercial )?(and )?educational (use|purposes) only
2|non-commercial|commercial|(for )?non ?commercial use only
2|public-domain|public domain|(released|dedicated|placed|is|are) (in|into|to) the public domain
1|public-domain|public domain|public domain
1|as-is|as is|(provided|distributed) (by .{1,80}? )?(on an )?as is( basis)?
1|terms-of-use|terms|subject to (the|our|these) terms (of use|of service|and conditions)
1|eula|end user|end user licen[sc]e agreement
1|unstated|licen|(licensed|released|distributed) under (the )?(terms of )?(the )?[^ ]+( [^ ]+)? licen[sc]e
1|unstated|licen|see (the )?(accompanying )?(file )?licen[sc]e( file)?( txt| md)? for (license |more |full )?(details|information|terms|text)
"""
