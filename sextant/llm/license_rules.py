"""Signature rules for license notices: label, keywords and wording.

A rule is tried only on texts that hold one of its keywords. Wordings are regular expressions
over words of letters and digits in lower case, separated by one space: "GPL-2.0+" reads
"gpl 2 0", and "LGPLv2.1" reads "lgplv2 1". Versions have rules of their own, and a name without
one has the family's label. Within a list, of two rules that match the same words the first
counts.
"""

#: Sentences of the license texts and of their standard notices.
TEXTS = [
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "hereby", r"permission is hereby granted free of charge to any person obtaining"),
    ("mit", "sublicense", r"without limitation the rights to use copy modify merge publish distribute sublicense and or sell"),
    ("mit-0", "hereby", r"permission is hereby granted free of charge(?: \S+){1,200}? to do so the software is provided"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided"),
    ("isc", "permission", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software"),
    ("bsd-4-clause", "redistribution", r"redistribution and use in source and binary forms(?: \S+){1,200}? all advertising materials mentioning features(?: \S+){1,200}? neither the name"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "redistribution", r"redistribution and use in source and binary forms(?: \S+){1,200}? neither the names? of"),
    ("bsd-3-clause", "redistribution", r"redistribution and use in source and binary forms(?: \S+){1,200}? may not be used to endorse or promote"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms"),
    ("bsd-2-clause", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("apache-2.0", "apache", r"licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    ("apache-2.0", "contributor", r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache-2.0", "apache", r"apache license version 2 0 january 2004"),
    ("apache-1.1", "apache", r"this product includes software developed by the apache software foundation"),
    ("gpl-2.0", "gnu", r"under the terms of the gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3.0", "gnu", r"under the terms of the gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2.0", "gnu", r"under the terms of the gnu general public license version 2 as published"),
    ("gpl-3.0", "gnu", r"under the terms of the gnu general public license version 3 as published"),
    ("gpl-2.0", "gnu", r"gnu general public license version 2 june 1991"),
    ("gpl-3.0", "gnu", r"gnu general public license version 3 29 june 2007"),
    ("gpl-3.0", "copyleft", r"the gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2.0", "licenses", r"the licenses for most software are designed to take away your freedom to share and change it"),
    ("gpl-3.0", "licenses", r"the licenses for most software and other practical works are designed to take away your freedom"),
    ("lgpl-2.0", "gnu", r"under the terms of the gnu library general public license as published by the free software foundation either version 2"),
    ("lgpl-2.1", "gnu", r"under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1"),
    ("lgpl-3.0", "gnu", r"under the terms of the gnu lesser general public license as published by the free software foundation either version 3"),
    ("lgpl-2.1", "gnu", r"gnu lesser general public license version 2 1 february 1999"),
    ("lgpl-3.0", "gnu", r"gnu lesser general public license version 3 29 june 2007"),
    ("agpl-3.0", "gnu", r"under the terms of the gnu affero general public license as published by the free software foundation either version 3"),
    ("agpl-3.0", "gnu", r"gnu affero general public license version 3 19 november 2007"),
    ("agpl-3.0", "affero", r"the gnu affero general public license is a free copyleft license"),
    ("gfdl", "gnu", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("gfdl-1.2", "gnu", r"this document under the terms of the gnu free documentation license version 1 2"),
    ("gfdl-1.3", "gnu", r"this document under the terms of the gnu free documentation license version 1 3"),
    ("mpl-2.0", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 1"),
    ("mpl-1.0", "mozilla", r"the contents of this file are subject to the mozilla public license version 1 0"),
    ("epl-1.0", "eclipse", r"made available under the terms of the eclipse public license v1 0"),
    ("epl-2.0", "eclipse", r"made available under the terms of the eclipse public license 2 0"),
    ("epl-1.0", "eclipse", r"the accompanying program is provided under the terms of this eclipse public license"),
    ("cddl-1.0", "distribution", r"the contents of this file are subject to the terms of the common development and distribution license"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented"),
    ("zlib", "misrepresented", r"altered source versions must be plainly marked as such and must not be misrepresented"),
    ("bsl-1.0", "boost", r"distributed under the boost software license version 1 0"),
    ("bsl-1.0", "hereby", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("unlicense", "unencumbered", r"free and unencumbered software"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("postgresql", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement"),
    ("hpnd", "permission", r"permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    ("ofl-1.1", "font", r"this font software is licensed under the sil open font license version 1 1"),
    ("ofl-1.1", "font", r"the goals of the open font license ofl are to stimulate worldwide development"),
    ("artistic-1.0", "artistic", r"the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
    ("artistic-2.0", "establishes", r"this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed"),
    ("perl", "perl", r"you can redistribute it and or modify it under the same terms as perl(?: itself)?"),
    ("perl", "perl", r"under the same terms as (?:the )?perl(?: 5)?(?: programming language)?(?: system)?(?: itself)?"),
    ("python-2.0", "psf", r"psf is making python available to licensee on an as is basis"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project"),
    ("ssleay", "eric", r"this product includes cryptographic software written by eric young"),
    ("php-3.01", "php", r"this product includes php software freely available from"),
    ("ijg", "jpeg", r"this software is based in part on the work of the independent jpeg group"),
    ("freetype", "freetype", r"portions of this software are copyright (?:c )?(?:\d\d\d\d )?the freetype project"),
    ("beerware", "beer", r"you can buy me a beer in return"),
    ("cc0-1.0", "affirmer", r"affirmer hereby overtly fully permanently irrevocably and unconditionally waives"),
    ("cc0-1.0", "waived", r"has waived all copyright and related or neighboring rights"),
    ("cc-by-4.0", "commons", r"bound by the terms and conditions of this creative commons attribution 4 0 international public license"),
    ("cc-by-sa-4.0", "commons", r"bound by the terms and conditions of this creative commons attribution sharealike 4 0 international public license"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("public-domain", "domain", r"(?:released|placed|dedicated|put|donated) (?:in)?to the public domain"),
    ("public-domain", "domain", r"(?:this|the) (?:work|text|file|code|software|book|document) is (?:in|part of) the public domain"),
    ("public-domain", "domain", r"public domain dedication"),
    ("proprietary", "proprietary", r"proprietary and confidential"),
    ("proprietary", "proprietary", r"confidential and proprietary"),
    ("proprietary", "unauthorized", r"unauthorized (?:copying|reproduction|distribution|use)(?: or distribution)? of this (?:file|document|work|software|material)"),
    ("proprietary", "reproduced", r"no part of this (?:publication|book|work|document) may be reproduced"),
    ("proprietary", "permission", r"may not be (?:reproduced|copied|redistributed|republished) without (?:the )?(?:prior |express |written )?permission"),
]

#: Addresses of license texts.
LINKS = [
    ("apache-2.0", "apache", r"apache org licenses license 2 0"),
    ("apache-1.1", "apache", r"apache org licenses license 1 1"),
    ("apache-2.0", "opensource", r"opensource org licen[cs]es?(?: license)? apache 2 0"),
    ("mit", "opensource", r"opensource org licen[cs]es?(?: license)? mit(?: license)?"),
    ("bsd-2-clause", "opensource", r"opensource org licen[cs]es?(?: license)? bsd 2 clause"),
    ("bsd-3-clause", "opensource", r"opensource org licen[cs]es?(?: license)? bsd 3 clause"),
    ("bsd", "opensource", r"opensource org licen[cs]es?(?: license)? bsd license"),
    ("isc", "opensource", r"opensource org licen[cs]es?(?: license)? isc"),
    ("zlib", "opensource", r"opensource org licen[cs]es?(?: license)? zlib"),
    ("gpl-2.0", "gnu", r"gnu org licenses(?: old licenses)? gpl 2 0"),
    ("gpl-3.0", "gnu", r"gnu org licenses gpl 3 0"),
    ("gpl", "gnu", r"gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", r"gnu org licenses(?: old licenses)? lgpl 2 1"),
    ("lgpl-3.0", "gnu", r"gnu org licenses lgpl 3 0"),
    ("lgpl", "gnu", r"gnu org (?:licenses|copyleft) (?:lgpl|lesser)"),
    ("agpl-3.0", "gnu", r"gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", r"gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", r"mozilla org mpl 2 0"),
    ("mpl-1.1", "mozilla", r"mozilla org mpl mpl 1 1"),
    ("mpl", "mozilla", r"mozilla org mpl"),
    ("epl-1.0", "eclipse", r"eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", r"eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", r"boost org license 1 0"),
    ("unlicense", "unlicense", r"unlicense org"),
    ("wtfpl", "wtfpl", r"wtfpl net"),
    ("ofl-1.1", "sil", r"scripts sil org ofl"),
    ("cc0-1.0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons", r"creativecommons org publicdomain mark 1 0"),
    ("cc-by-4.0", "creativecommons", r"creativecommons org licenses by 4 0"),
    ("cc-by-3.0", "creativecommons", r"creativecommons org licenses by 3 0"),
    ("cc-by-2.0", "creativecommons", r"creativecommons org licenses by 2 0"),
    ("cc-by-sa-4.0", "creativecommons", r"creativecommons org licenses by sa 4 0"),
    ("cc-by-sa-3.0", "creativecommons", r"creativecommons org licenses by sa 3 0"),
    ("cc-by-sa-2.0", "creativecommons", r"creativecommons org licenses by sa 2 0"),
    ("cc-by-nc-4.0", "creativecommons", r"creativecommons org licenses by nc 4 0"),
    ("cc-by-nc-3.0", "creativecommons", r"creativecommons org licenses by nc 3 0"),
    ("cc-by-nd-4.0", "creativecommons", r"creativecommons org licenses by nd 4 0"),
    ("cc-by-nc-sa-4.0", "creativecommons", r"creativecommons org licenses by nc sa 4 0"),
    ("cc-by-nc-nd-4.0", "creativecommons", r"creativecommons org licenses by nc nd 4 0"),
    ("odbl-1.0", "opendatacommons", r"opendatacommons org licenses odbl"),
]

#: Names, from the most exact to the family.
NAMES = [
    ("apache-2.0", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    ("apache-1.0", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("apache-2.0", "apache", r"apache (?:v ?)?2(?: 0)? licen[cs]e"),
    ("apache-2.0", "apache", r"(?:licen[cs]ed?|released|distributed|available) (?:under )?(?:the )?apache (?:v ?)?2(?: 0)?"),
    ("apache-2.0", "asl", r"asl 2 0"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("mit", "mit", r"(?:mit|expat|mit x11|x11 mit)(?: style)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit", "mit", r"(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?mit"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause|freebsd) bsd(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original|old|4 clause|four clause) bsd(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"bsd (?:4|four) clause(?: licen[cs]e)?"),
    ("0bsd", "bsd", r"(?:zero clause|0 clause|free public) bsd(?: licen[cs]e)?"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd", "bsd", r"bsd(?: style| type| like)? licen[cs]e"),
    ("bsd", "bsd", r"(?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of )?(?:the )?bsd"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("libpng", "libpng", r"libpng licen[cs]e"),
    ("bsl-1.0", "boost", r"boost (?:software )?licen[cs]e(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: version)?(?: 1 1)?"),
    ("sspl-1.0", "server", r"server side public licen[cs]e"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero (?:general public|gpl) licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("agpl-1.0", "affero", r"affero general public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e"),
    ("agpl-3.0", "agpl agplv3 agpl3", r"(?:gnu )?(?:agplv3|agpl3|agpl (?:version |v ?)?3)(?: 0)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-2.1", "lesser library", r"(?:gnu )?(?:lesser|library) general public licen[cs]e (?:version |v ?)?2 1"),
    ("lgpl-2.0", "lesser library", r"(?:gnu )?(?:lesser|library) general public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("lgpl-3.0", "lesser library", r"(?:gnu )?(?:lesser|library) general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("lgpl", "lesser library", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("lgpl-2.1", "lgpl lgplv2 lgpl2", r"(?:gnu )?(?:lgplv2|lgpl2|lgpl (?:version |v ?)?2) 1"),
    ("lgpl-2.0", "lgpl lgplv2 lgpl2", r"(?:gnu )?(?:lgplv2|lgpl2|lgpl (?:version |v ?)?2)(?: 0)?"),
    ("lgpl-3.0", "lgpl lgplv3 lgpl3", r"(?:gnu )?(?:lgplv3|lgpl3|lgpl (?:version |v ?)?3)(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-1.0", "general", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?"),
    ("gpl-2.0", "general", r"version 2(?: 0)? of the (?:gnu )?general public licen[cs]e"),
    ("gpl-3.0", "general", r"version 3(?: 0)? of the (?:gnu )?general public licen[cs]e"),
    ("gpl", "general", r"(?:gnu )?general public licen[cs]e"),
    ("gpl", "gnu", r"gnu public licen[cs]e"),
    ("gpl-2.0", "gpl gplv2 gpl2", r"(?:gnu )?(?:gplv2|gpl2|gpl (?:version |v ?)?2)(?: 0)?"),
    ("gpl-3.0", "gpl gplv3 gpl3", r"(?:gnu )?(?:gplv3|gpl3|gpl (?:version |v ?)?3)(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl-1.1", "documentation", r"(?:gnu )?free documentation licen[cs]e (?:version |v ?)?1 1"),
    ("gfdl-1.2", "documentation", r"(?:gnu )?free documentation licen[cs]e (?:version |v ?)?1 2"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[cs]e (?:version |v ?)?1 3"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e"),
    ("gfdl-1.2", "gfdl", r"gfdl (?:version |v ?)?1 2"),
    ("gfdl-1.3", "gfdl", r"gfdl (?:version |v ?)?1 3"),
    ("gfdl", "gfdl", r"gfdl"),
    ("mpl-1.0", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("mpl-1.1", "mpl", r"mpl (?:version |v ?)?1 1"),
    ("mpl-2.0", "mpl", r"mpl (?:version |v ?)?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("edl-1.0", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cpl-1.0", "common", r"common public licen[cs]e(?: version)?(?: 1 0)?"),
    ("cpal-1.0", "attribution", r"common public attribution licen[cs]e"),
    ("cddl-1.1", "distribution", r"common development and distribution licen[cs]e (?:version |v ?)?1 1"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[cs]e(?: version| v)?(?: 1 0)?"),
    ("cddl", "cddl", r"cddl(?: licen[cs]e)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e (?:version |v ?)?1(?: 0)?"),
    ("artistic-2.0", "artistic", r"artistic licen[cs]e (?:version |v ?)?2(?: 0)?"),
    ("artistic", "artistic", r"artistic licen[cs]e"),
    ("python-2.0", "python psf", r"(?:python software foundation|psf|python) licen[cs]e(?: version)?(?: 2)?"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "fuck", r"do what the fuck you want to public licen[cs]e"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("beerware", "beerware", r"beerware(?: licen[cs]e)?"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("php-3.01", "php", r"php licen[cs]e (?:version |v ?)?3 01"),
    ("php", "php", r"php licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("curl", "curl", r"curl licen[cs]e"),
    ("eupl-1.1", "union eupl", r"(?:european union public licen[cs]e|eupl) (?:version |v ?)?1 1"),
    ("eupl-1.2", "union eupl", r"(?:european union public licen[cs]e|eupl) (?:version |v ?)?1 2"),
    ("eupl", "union eupl", r"(?:european union public licen[cs]e|eupl)"),
    ("cecill-2.1", "cecill", r"cecill (?:version |v ?)?2 1"),
    ("cecill", "cecill", r"cecill(?: licen[cs]e)?"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("osl-3.0", "software", r"open software licen[cs]e(?: version)?(?: 3 0)?"),
    ("afl-3.0", "academic", r"academic free licen[cs]e(?: version)?(?: 3 0)?"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e(?: version)?(?: 2 0)?"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa(?: open source)? licen[cs]e"),
    ("unicode-dfs-2016", "unicode", r"unicode licen[cs]e(?: agreement)?"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e"),
    ("mulan-psl-2.0", "mulan", r"mulan permissive software licen[cs]e"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[cs]e(?: version| v)?(?: 1 1)?"),
    ("odbl-1.0", "database odbl", r"(?:open database licen[cs]e|odbl)"),
    ("odc-by-1.0", "commons", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", "commons", r"open data commons public domain dedication"),
    ("ogl-uk-3.0", "government", r"open government licen[cs]e(?: version| v)?(?: 3 0)?"),
    ("gutenberg", "gutenberg", r"(?:full )?project gutenberg(?: tm)? licen[cs]e"),
    ("openrail", "rail openrail", r"(?:open)?rail(?: m)? licen[cs]e"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "commons", r"creative commons (?:zero|public domain dedication)"),
    ("cc-by-nc-sa-4.0", "commons", r"creative commons attribution non ?commercial share ?alike 4(?: 0)?"),
    ("cc-by-nc-sa-3.0", "commons", r"creative commons attribution non ?commercial share ?alike 3(?: 0)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc-nd-4.0", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s 4(?: 0)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-sa-4.0", "commons", r"creative commons attribution share ?alike 4(?: 0)?"),
    ("cc-by-sa-3.0", "commons", r"creative commons attribution share ?alike 3(?: 0)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by-nc-4.0", "commons", r"creative commons attribution non ?commercial 4(?: 0)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial"),
    ("cc-by-nd-4.0", "commons", r"creative commons attribution no ?deriv(?:ative)?s 4(?: 0)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-4.0", "commons", r"creative commons attribution(?: international)?(?: licen[cs]e)? 4(?: 0)?"),
    ("cc-by-3.0", "commons", r"creative commons attribution(?: unported)?(?: licen[cs]e)? 3(?: 0)?"),
    ("cc-by", "commons", r"creative commons attribution(?: licen[cs]e)?"),
    ("cc", "commons", r"creative commons licen[cs]e"),
    ("cc-by-nc-sa-4.0", "cc", r"cc by nc sa 4(?: 0)?"),
    ("cc-by-nc-sa-3.0", "cc", r"cc by nc sa 3(?: 0)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa"),
    ("cc-by-nc-nd-4.0", "cc", r"cc by nc nd 4(?: 0)?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd"),
    ("cc-by-sa-4.0", "cc", r"cc by sa 4(?: 0)?"),
    ("cc-by-sa-3.0", "cc", r"cc by sa 3(?: 0)?"),
    ("cc-by-sa", "cc", r"cc by sa"),
    ("cc-by-nc-4.0", "cc", r"cc by nc 4(?: 0)?"),
    ("cc-by-nc", "cc", r"cc by nc"),
    ("cc-by-nd-4.0", "cc", r"cc by nd 4(?: 0)?"),
    ("cc-by-nd", "cc", r"cc by nd"),
    ("cc-by-4.0", "cc", r"cc by 4(?: 0)?"),
    ("cc-by-3.0", "cc", r"cc by 3(?: 0)?"),
    ("proprietary", "proprietary", r"proprietary licen[cs]e"),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)\d\d"),
]

#: Identifiers that are too short to stand for a license without the tag before them.
TAGGED = [
    (label, "spdx", rf"spdx license identifier {words}") for label, words in (
        ("apache-2.0", "apache 2 0"), ("mit", "mit"), ("isc", "isc"), ("zlib", "zlib"),
        ("x11", "x11"), ("ruby", "ruby"), ("vim", "vim"), ("curl", "curl"), ("ncsa", "ncsa"),
        ("openssl", "openssl"), ("postgresql", "postgresql"), ("unlicense", "unlicense"),
        ("bsl-1.0", "bsl 1 0"), ("epl-1.0", "epl 1 0"), ("epl-2.0", "epl 2 0"),
        ("artistic-1.0", "artistic 1 0"), ("artistic-2.0", "artistic 2 0"),
        ("ofl-1.1", "ofl 1 1"), ("python-2.0", "python 2 0"), ("upl-1.0", "upl 1 0"))]

#: Wordings that look like a license and are none: they suppress the names within them.
OTHERS = [
    ("apache", r"apache (?:version )?\d(?: \d\d?)?(?: \d\d?)? (?:web|http) ?server"),
    ("apache", r"apache (?:http |web )?server(?: version)? \d(?: \d\d?)?"),
    ("gpl lgpl agpl mit bsd apache", r"(?:not|neither) (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?(?:gpl|lgpl|agpl|mit license|bsd license|apache license)"),
]
