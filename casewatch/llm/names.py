"""Find names of persons by known names and by what stands around them.

A name is a run of capitalised words.  It counts if a title, a greeting or a closing
formula leads to it, if one of its words is a known name, or if it has two or three
unknown words that stand where texts speak of persons, or that the text never writes
in lower case.  Every further mention of a name that was found in a text counts too.
"""

import re
from collections.abc import Iterator

# Given names by script and gender, each in one list only.
GIVEN_NAMES = {
    "latin-f": """Abigail Ada Adriana Agnes Aisha Alejandra Alexandra Alice Alicia Alina Alison Amanda Amelia Amélie Amy
        Ana Andrea Angela Angelika Anita Anja Anke Ann Anna Anne Annette Annie Antonia Ashley Astrid Audrey Aurélie Barbara
        Beatrice Beatriz Bettina Betty Beverly Birgit Brenda Brigitte Camille Carla Carmen Carol Caroline Carolyn Catherine
        Cecilia Céline Chantal Charlotte Cheryl Chloé Christina Christine Claire Clara Claudia Concepción Consuelo Cristina
        Cynthia Daniela Danielle Debbie Deborah Denise Diana Diane Dolores Donna Doris Dorothy Edith Eileen Elena Eleanor
        Elisabeth Elise Eliza Elizabeth Ella Ellen Émilie Emily Emma Erika Esther Eva Evelyn Fatima Fiona Florence Frances
        Françoise Franziska Frieda Gabriela Gabriele Geneviève Gertrud Gisela Gloria Greta Guadalupe Hannah Hanna Heather
        Heidi Heike Helen Helena Helga Hélène Hildegard Ida Ilse Inés Inge Ingrid Irene Irina Isabel Isabella Isabelle Jacqueline
        Jana Jane Janet Janice Jasmin Jean-Marie Jennifer Jessica Joan Joanna Josefina Joyce Juana Judith Judy Julia Juliane
        Julie Karen Karin Katharina Katherine Kathleen Kathryn Katja Katrin Kelly Kerstin Kimberly Kirsten Laura Lauren Léa
        Lena Leticia Linda Lisa Louise Lourdes Lucia Lucía Lucy Luisa Lydia Madeleine Manon Manuela Margaret Margarita Margot
        Maria María Mariana Marie Marilyn Marina Marion Marlene Marta Martha Martina Martine Mary Mathilde Megan Melanie
        Melissa Mercedes Mia Michelle Monica Monika Monique Nadine Nancy Natalia Natalie Nathalie Nicole Nina Nora Olga
        Olivia Pamela Patricia Paula Pauline Petra Phyllis Pilar Priya Rachel Raquel Rebecca Renate Rita Roberta Rocío Rosa
        Rosario Rosemary Ruth Sabine Samantha Sandra Sara Sarah Sharon Sheila Shirley Silke Silvia Simone Sofia Sofía Sonja
        Sophia Sophie Stefanie Stephanie Susan Susanne Suzanne Sylvie Tamara Tanja Teresa Theresa Tiffany Tina Ulrike Ursula
        Ute Valentina Valerie Vanessa Vera Verónica Veronica Victoria Virginia Virginie Wendy Ximena Yolanda Yvonne Zoe""",
    "latin-m": """Aaron Adam Adrian Ahmed Alain Alan Albert Alberto Alejandro Alexander Alexandre Alfred Alfredo Ali Allan
        Anders Andreas Andrés Andrew Andy Ángel Anthony Antoine Antonio Armando Arnaud Arthur Arturo Axel Barry Benjamin
        Benoît Bernard Bernd Bernhard Björn Bob Bradley Brandon Brian Bruce Bruno Bryan Carl Carlos Carsten César Charles
        Chris Christian Christoph Christophe Christopher Claude Claus Colin Craig Curtis Damien Daniel Darren Dave David
        Dennis Derek Didier Diego Dieter Dietrich Dirk Dmitri Donald Douglas Dylan Eberhard Edgar Eduardo Edward Edwin
        Emilio Emmanuel Enrique Eric Erich Erik Ernesto Ernst Esteban Étienne Eugene Fabian Felipe Félix Felix Fernando
        Francisco François Franz Fred Frédéric Frederick Friedrich Fritz Gabriel Gary Geoffrey Georg George Georges Gerald
        Gerard Gérard Gerhard Gilbert Gilles Giovanni Giuseppe Gonzalo Gordon Greg Gregory Guido Guillaume Guillermo Günter
        Günther Gustavo Hans Harald Harold Harry Hartmut Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Holger Horst
        Howard Hugo Ian Ignacio Ivan Jack Jacob Jacques Jaime Jakob James Jamie Jan Jason Javier Jean Jeff Jeffrey Jens
        Jeremy Jérôme Jerry Jesse Jim Jimmy Joachim Joe Joel Johan Johann Johannes John Johnny Jon Jonas Jonathan Jorge José
        Jose Joseph Joshua Juan Jules Julien Julio Jürgen Justin Karl Keith Kenneth Kevin Klaus Kurt Kyle Lars Laurent
        Lawrence Leon Leonard Leonardo Lorenzo Louis Luc Luca Lucas Ludwig Luis Lukas Manfred Manuel Marc Marcel Marco
        Marcus Mario Markus Martin Mateo Mathieu Matthew Matthias Maurice Maximilian Mehmet Michael Michel Miguel Mike
        Mohamed Mohammed Moritz Nathan Neil Nicholas Nicolas Niklas Nikolaus Norbert Norman Olaf Oliver Olivier Oscar
        Otto Pablo Pascal Patrick Paul Pedro Peter Philip Philipp Philippe Pierre Rafael Rainer Rajesh Ralf Ralph Ramón
        Raphaël Raúl Raymond Reinhard Rémi René Ricardo Richard Robert Roberto Rodrigo Roger Roland Rolf Ronald Rudolf
        Russell Ryan Samuel Santiago Scott Sean Sebastian Sébastien Sergio Simon Stefan Stephan Stéphane Stephen Steve Steven
        Stuart Sven Terry Théo Theodor Thierry Thomas Thorsten Tim Timothy Tobias Todd Tom Tomás Tony Travis Tyler Ulrich
        Uwe Vicente Victor Vincent Volker Walter Wayne Werner Wilhelm William Wolfgang Xavier Yann Yves Zachary""",
    "cyrillic-f": """Александра Алина Алла Анастасия Анна Валентина Валерия Вера Виктория Галина Дарья Екатерина Елена
        Елизавета Ирина Ксения Лариса Людмила Маргарита Марина Мария Надежда Наталья Нина Оксана Ольга Полина Светлана София
        Тамара Татьяна Юлия""",
    "cyrillic-m": """Александр Алексей Анатолий Андрей Антон Артём Борис Вадим Валерий Василий Виктор Виталий Владимир
        Вячеслав Георгий Григорий Дмитрий Евгений Иван Игорь Илья Кирилл Константин Максим Михаил Николай Олег Павел Пётр
        Роман Сергей Степан Фёдор Юрий""",
    "greek-f": "Αγγελική Αικατερίνη Άννα Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Ευαγγελία Κατερίνα Μαρία Παρασκευή Σοφία",
    "greek-m": """Αθανάσιος Αλέξανδρος Αντώνης Βασίλης Γεώργιος Γιάννης Γιώργος Δημήτρης Ιωάννης Κώστας Μιχάλης Νίκος
        Παναγιώτης Χρήστος""",
}
GIVEN_NAMES = {kind: names.split() for kind, names in GIVEN_NAMES.items()}
LIST_OF = {name: names for names in GIVEN_NAMES.values() for name in names}

# Given names that are common words as well: they count in front of another name only.
_ALSO_WORDS = set("""Amber April Art Bill Christian Dawn Daisy Eve Faith Frank Gene Grace Grant Guy Hope Ivy Joy June Lily Mark
    Max May Mercedes Miles Norman Pat Pearl Pilar Ray Rich Rob Rose Ruby Sky Summer Victoria Virginia Will Florence Charlotte
    Dolores Rosario Lourdes Concepción Santiago Вера Надежда Роман""".split())

_FAMILY_NAMES = set("""Adams Aguilar Ahmed Alexander Allen Alonso Alvarez Álvarez Anderson Andersson Andrews Armstrong Arnold
    Bailey Baker Barnes Bauer Baumann Becker Bell Bennett Berg Berger Bernard Bertrand Blanc Blanco Bonnet Boyer Braun Brooks
    Brown Bryant Burns Butler Campbell Carter Castillo Castro Chen Clark Clarke Coleman Collins Cook Cooper Cox Cruz Davies
    Davis Delgado Díaz Diaz Dietrich Domínguez Dubois Dupont Durand Edwards Ellis Evans Fernández Fernandez Ferrari Fischer
    Fisher Fleming Flores Fontaine Ford Foster Fournier Franke Friedrich Fuchs García Garcia Garnier Gibson Gil Girard Gómez
    Gomez González Gonzalez Graham Gray Green Griffin Gupta Gutiérrez Haas Hall Hamilton Hansen Harris Harrison Hartmann
    Hayes Henderson Hernández Hernandez Herrmann Hill Hoffmann Hofmann Howard Hughes Huber Hunt Ivanov Jackson Jenkins Jensen
    Jiménez Johansson Johnson Jones Jordan Jung Kaiser Keller Kelly Kennedy Khan Kim King Klein Koch Köhler König Kowalski
    Krause Krüger Kühn Kumar Lambert Lange Larsen Laurent Lee Lefebvre Lehmann Leroy Lewis Li Liu Long López Lopez Lorenz
    Ludwig Maier Marshall Martin Martínez Martinez Mason Mayer McDonald Medina Mendoza Mercier Meier Meyer Miller Mitchell
    Molina Moore Morales Moreau Morel Moreno Morgan Morris Müller Muller Muñoz Murphy Murray Myers Navarro Nelson Neumann
    Nguyen Nielsen Novak Olsen Ortega Ortiz Owens Palmer Parker Patel Perez Pérez Perkins Perrin Peters Peterson Petit Phillips
    Pohl Powell Price Ramírez Ramirez Ramos Reed Reyes Reynolds Richards Richardson Richter Rivera Roberts Robertson Robin
    Robinson Rodríguez Rodriguez Rogers Romero Ross Rossi Rousseau Roux Rubio Ruiz Russell Russo Ryan Sánchez Sanchez Sanders
    Sanz Sauer Schäfer Schmid Schmidt Schmitt Schmitz Schneider Scholz Schröder Schubert Schulte Schulz Schulze Schumacher
    Schuster Schwarz Scott Serrano Shaw Silva Simmons Simpson Singh Smith Snyder Sokolov Stein Stevens Stewart Sullivan
    Suárez Suzuki Tanaka Taylor Thomas Thompson Torres Tucker Turner Vargas Vázquez Vidal Vincent Vogel Vogt Wagner Walker
    Wallace Walsh Walter Wang Ward Watson Weber Webb Weiß Weiss Wells Werner West White Williams Williamson Wilson Winkler Winter
    Wolf Wolff Wood Woods Wright Wu Yang Young Zhang Ziegler Zimmermann Иванов Иванова Петров Петрова Смирнов Смирнова Кузнецов
    Кузнецова Попов Попова Соколов Соколова Παπαδόπουλος""".split())

_TITLES = set("""Mr Mrs Ms Miss Mx Dr Prof Professor Doctor Sir Madam Lady Lord Judge Officer Captain Sergeant Nurse Herr Herrn Frau
    Doktor Monsieur Madame Mademoiselle Mme Mlle Maître Señor Señora Señorita Sr Sra Srta Don Doña Господин Госпожа Κύριος Κυρία
    MR MRS MS DR PROF""".split())
_GREETINGS = set("""Dear Hi Hello Hey Hallo Liebe Lieber Geehrte Geehrter Bonjour Salut Cher Chère Hola Estimado Estimada Querido
    Querida Здравствуйте Привет Уважаемый Уважаемая""".split())
# Capitalised words that are no part of a name.
_NO_NAMES = set("""A About After All Also Although An And Any Are As At Be Because Before But By Can City College Colleague
    Colleagues Committee Company Corporation Council County Court Customer Customers Department Do Does During Each East Every
    Everybody Everyone Folks For Foundation Free Friday Friend Friends From General Government Great Group Had Has Have He Her His
    Hospital House How However I If In Inc Institute International Into Is It Its January February March June July August September
    October November December Ladies Gentlemen License Licence Ltd Madam Many Ministry Monday More Most My National New No North Not
    Now Of Office On One Or Other Our Park Party Please Public Republic River Road Saint San School Second She Since Sir Sirs Some
    South Station Street Sunday Saturday Team Thank Thanks That The Their Then There These They This Those Thursday To Tuesday United
    University Until Users Was We Wednesday Were West What When Where Which While Who Why With World Yes You Your Apache Software
    American British English French German Spanish European States Kingdom York
    Aber Als Am An Auf Aus Bei Damen Herren Das Dem Den Der Des Die Ein Eine Er Es Für Ich Im In Ist Kollegen Mit Nach Nicht Oder
    Sehr Sie Und Uns Von Vor War Was Wenn Wer Wie Wir Zu Zum Zur Au Aux Avec Ce Ces Cette Comme Dans De Des Du Elle En Est Et Il Ils
    Je La Le Les Mais Nous Ou Par Pas Pour Que Qui Sa Ses Son Sur Tous Un Une Vous Al Como Con Cuando De Del El Ella En Ese Esta Este
    Las Lo Los Más Me Mi Muy No Para Pero Por Se Si Sin Su Sus Todos Una Uno Usted Y Yo""".split())

_CAPITALS = "".join(chr(c) for c in range(0x530) if chr(c).isupper())
_WORD = re.compile(rf"(?<![\w@/\\])[{_CAPITALS}][^\W\d_]*+(?:[-'’](?!s\b)[^\W\d_]+)*+(?![\w@])")
_PARTICLES = r"(?: (?:von|van|der|den|de|du|des|del|la|le|las|los|di|da|dos|zu|zur|bin|al|el|y|ter|ten)(?= ))*"
_BETWEEN = re.compile(_PARTICLES + r" ")
_AFTER_SHORT = re.compile(r"[.,]?[ \xa0]?")
_LEADS = re.compile(
    r"(?:regards|wishes|sincerely|faithfully|truly|cheers|thanks|yours|love|grüßen|grüße|gruß|cordialement|salutations|amitiés"
    r"|saludos|atentamente|cordialmente|abrazo|уважением)\s*[,.!]?\s*[-–—]*\s*$"
    r"|\b(?:signed(?: by)?|name is|name was|named|called|i am|i'm|this is|ich heiße|ich bin|mein name ist|m'appelle|je suis|me llamo"
    r"|mi nombre es|soy|меня зовут|(?:name|author|patient|client|contact|customer|employee|from|kunde|nom|nombre|attn)\s*:)\s*$", re.I)
# The last words of what leads to a name: a quick test before the whole expression.
_LEAD_WORDS = set("""regards wishes sincerely faithfully truly cheers thanks yours love grüßen grüße gruß cordialement salutations amitiés
    saludos atentamente cordialmente abrazo уважением signed by is was named called am i'm heiße bin ist m'appelle suis llamo es soy зовут
    name author patient client contact customer employee from kunde nom nombre attn""".split())
_BEFORE_PERSON = re.compile(
    r"\b(?:by|from|with|contact|ask|asked|tell|told|met|meet|meeting|call|phone|email|see|visit|and|to|for|von|mit|bei|an|und|par|avec"
    r"|chez|et|à|por|con|a|y|copyright(?: \(c\)| ©)?(?: [\d, -]+)?|patient|client|witness|colleague|neighbou?r|friend|husband|wife|son"
    r"|daughter|brother|sister|mother|father)[ ]$", re.I)
_AFTER_PERSON = re.compile(
    r"(?:'s|’s)?(?: [(<]|, (?:who|whose|born|aged|\d\d\b)| (?:said|says|wrote|writes|called|lives|lived|works|worked|asked|told|was born|died"
    r"|met|signed|arrived|reported|explained|added|replied|phoned|visited|moved|joined|has|had|is|was|will|sagte|schrieb|wohnt|arbeitet"
    r"|hat|ist|war|rief|a dit|a écrit|habite|travaille|est|était|dijo|escribió|vive|trabaja|es|fue|сказал|написал)\b)")


def _is_led(text: str, start: int) -> bool:
    """Whether a closing formula or an introduction stands before a place."""
    before = text[max(0, start - 40):start]
    last = before.rstrip(" ,.!:\n\r\t-–—").split()[-1:]
    return bool(last) and last[0].lower() in _LEAD_WORDS and _LEADS.search(before) is not None


def _runs(text: str) -> Iterator[list[re.Match]]:
    """Capitalised words that stand together, with particles, and full stops after initials and titles."""
    run = []
    for word in _WORD.finditer(text):
        if run:
            last = run[-1]
            short = len(last[0]) == 1 or last[0] in _TITLES or last[0] in _GREETINGS
            gap = text[last.end():word.start()] if word.start() - last.end() < 25 else "\n"
            if not (_BETWEEN.fullmatch(gap) or (short and _AFTER_SHORT.fullmatch(gap))):
                yield run
                run = []
        run.append(word)
    if run:
        yield run


def _named(text: str, run: list[re.Match]) -> list[re.Match]:
    """The words of a run that name a person."""
    k = next((k for k in range(len(run), 0, -1) if run[k - 1][0] in _TITLES or run[k - 1][0] in _GREETINGS), 0)
    led, rest = k > 0, run[k:]
    while rest and not led and rest[0][0] in _NO_NAMES:
        rest = rest[1:]
    stop = next((k for k, w in enumerate(rest) if w[0] in _NO_NAMES and len(w[0]) > 1), len(rest))
    rest = rest[:stop]
    if not rest:
        return []
    words = [w[0] for w in rest]
    if led:
        return rest[:4]
    whole = rest[-1] is run[-1]
    for k, word in enumerate(words):
        pair = k + 1 < len(words)
        known = word in LIST_OF or word in _ALSO_WORDS or (word.isupper() and len(word) > 2 and pair and word.title() in LIST_OF)
        if known and (pair or word not in _ALSO_WORDS) or (pair and words[k + 1] in _FAMILY_NAMES):
            while k and len(words[k - 1]) == 1:  # initials
                k -= 1
            return rest[k:k + 4]
    start, end = rest[0].start(), rest[-1].end()
    if _is_led(text, start):
        return rest[:4]
    usual = 2 <= len(words) <= 3 and len(set(words)) > 1 and whole and not any(
        w.isupper() and len(w) > 1 for w in words)
    if usual and (_AFTER_PERSON.match(text, end) or _BEFORE_PERSON.search(text[max(0, start - 30):start])
                  or not any(re.search(rf"(?<!\w){re.escape(w.lower())}(?!\w)", text) for w in words)):
        return rest
    return []


def find_names(text: str) -> list[tuple[int, int]]:
    """Ranges of all words that name persons, in order."""
    found = {w.span(): w[0] for run in _runs(text) if len(run) > 1 or run[0][0] in LIST_OF
             or _is_led(text, run[0].start()) for w in _named(text, run)}
    if found:
        again = {w for w in found.values() if len(w) > 2 and w not in _ALSO_WORDS}
        found |= {w.span(): w[0] for w in _WORD.finditer(text) if w[0] in again}
    return sorted(found)
