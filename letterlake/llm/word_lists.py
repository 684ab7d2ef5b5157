"""Lowercase word lists for English, German, French and Spanish."""

# The most common function words in each language.
STOP_WORDS = tuple("""
    a an and are as at be by for from have in is it not of on or that the this to was with
    auf das dem den der des die ein eine für im ist mit nicht sich und von zu
    au avec dans de du en est et la le les par pour que qui sur un une
    al con del el es las lo los no para por se su una y
    """.split())

# Second-person words, which address the reader directly.
SECOND_PERSON = tuple("""
    u ur you your youre yours yourself yourselves
    dein deine dich dir du euch
    te toi ton tu votre vous
    eres ti tú usted ustedes vosotros
    """.split())

# Common abusive words by category. These only seed the toxicity model, which learns more words from labeled data.
ABUSIVE_WORDS = {
    "insult": tuple("""
        clown coward creep disgusting dumb fool freak garbage idiot idiots imbecile jerk liar loser losers moron
        morons pathetic pig scum stupid trash ugly useless worthless
        abschaum depp dumm dummkopf trottel versager
        abruti connard crétin débile imbécile minable
        basura estúpido gilipollas idiota imbécil tonto
        """.split()),
    "profanity": tuple("""
        asshole bastard bitch bullshit crap damn fuck fucked fucking shit
        arschloch scheiße verdammt
        merde putain salaud
        cabrón joder mierda
        """.split()),
    "threat": tuple("""
        destroy hate hurt kill murder punch shoot stab strangle
        hasse töten umbringen
        crever déteste tuer
        matar muérete odio
        """.split()),
}
